"""Operators that turn a crawl into language-model training data.

Each module holds one operator over DataFrames of documents, pages or vectors;
``jobs`` applies them to the tables of an archive folder.
"""
