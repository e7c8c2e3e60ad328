"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents (an id column and
a text column, other columns are never touched); `reports` runs them over a
folder of tables. Nothing outside this package imports it.
"""
