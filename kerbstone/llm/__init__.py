"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, `docs` is a DataFrame with an integer `doc_id` column and a `text` column.
Nothing outside this package depends on it.
"""
