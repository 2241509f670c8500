"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless an operator says
otherwise, a word is a run of characters other than space and U+0009 to U+000D, and null text has
no words. Nothing else in the library depends on this package.
"""
