"""Operators that turn raw web pages, documents, vectors and conversations
into training data for language models.

Each module holds one operator with its own interface over DataFrames;
``queries`` applies them to the tables of a folder. Nothing else in the
library imports this package.
"""
