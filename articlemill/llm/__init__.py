"""Operators that prepare plain documents for training language models.

They take DataFrames with an integer ``doc_id`` and a ``text`` (or a ``vec_id`` and an
``embedding``); ``jobs`` applies them to the tables of a data root. Nothing else in the library
depends on this package.
"""
