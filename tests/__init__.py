"""Tests for the coilcast library."""
