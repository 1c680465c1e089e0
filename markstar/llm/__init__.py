"""Operators that prepare text corpora for language-model training, and their queries.

Each module holds one operator with its own interface and, at the end, the query that
applies it to the tables of one folder.  Nothing outside this package imports it.
"""
