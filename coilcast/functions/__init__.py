"""Builders for scalar Spark SQL expressions. Each function takes and returns SQL strings."""
