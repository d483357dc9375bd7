"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames. Documents have at least ``doc_id`` and ``text``; null text is treated as
empty. ``queries`` applies the operators to a directory of tables. Nothing else in the library depends on this package.
"""
