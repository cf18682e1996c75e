"""Operators that prepare text for training language models.

They read tables of documents, web pages and conversations and, like the
rest of the library, take DataFrames and return DataFrames. Nothing outside
this package imports it.
"""
