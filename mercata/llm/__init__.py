"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Each module holds one
operator with its own interface; :mod:`mercata.llm.jobs` applies the operators
to the tables of a data folder.
"""
