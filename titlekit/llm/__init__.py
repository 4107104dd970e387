"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Nothing else in the library depends
on this package, so it can be excluded from a deployment.
"""
