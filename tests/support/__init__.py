"""Synthetic test data and simple, unoptimised reference implementations of the library."""
