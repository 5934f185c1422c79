"""Operators that turn a raw text corpus into training data for language models.

Nothing else in foldwise depends on this package. See README.md in this directory.
"""
