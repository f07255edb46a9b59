"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents (or web pages) as
DataFrame in, DataFrame out. ``queries`` applies them to stored tables. The
operators read only the columns they name, so a table may carry any others.
"""
