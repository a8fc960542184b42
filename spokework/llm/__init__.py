"""Operators that prepare text corpora for training language models.

Each operator reads only its specified input columns, so other columns may have any name. The
rest of the library does not depend on this package.
"""
