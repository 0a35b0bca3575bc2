"""Operators that prepare text, pages and vectors for training language models.

Import the operator modules directly; nothing outside this package depends on them.
"""
