"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (or pages) and the
query that applies it to a folder of tables.
"""
