"""Operators that prepare text corpora for training language models.

Each module is one operator over a table of documents or web pages; they take
and return DataFrames and run on the caller's session. ``queries`` applies
them to a folder of tables.
"""
