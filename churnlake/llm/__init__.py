"""Operators that prepare web text, chats and embeddings for training language models.

Nothing else in the library imports this package.
"""
