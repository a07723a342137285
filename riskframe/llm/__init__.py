"""Operators that prepare text corpora for training language models.

They build on the library's general helpers, and nothing else in the library imports them. Each operator reads only the
specified columns, so extra input columns are safe regardless of their names.
"""
