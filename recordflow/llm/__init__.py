"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or vectors) and the job
that applies it to the stored table with production parameters. Nothing else in the
library imports this package.
"""
