"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns. Reporting operators ignore
all other columns and return their own schema, so column names cannot collide. Filtering operators
pass every input column through unchanged, regardless of its name.
"""
