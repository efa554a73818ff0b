"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its README describes the operators, ``jobs`` applies each one to
the tables in a data directory, and ``corpus`` documents how they handle missing and duplicate rows.
"""
