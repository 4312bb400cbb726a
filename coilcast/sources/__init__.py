"""Readers and writers for input files, result tables, the model store and the run log."""
