"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators that add columns overwrite
existing columns of the same name and preserve all others. Nothing else in the library depends on this package.
"""
