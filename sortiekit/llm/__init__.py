"""Operators that turn a corpus of documents into training data.

Each module holds one operator with its own interface; ``queries`` applies them
to the ``documents`` tables of a data folder.
"""
