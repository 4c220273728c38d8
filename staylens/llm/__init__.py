"""Operators that prepare documents, vectors, pages and chats for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables of a data folder. Nothing else in the library imports this package.
"""
