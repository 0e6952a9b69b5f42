"""Operators that prepare text, vectors and conversations for training language models.

Nothing else in the library imports this package. Each module holds one
operator with its own interface; ``queries`` applies them to the stored
tables with production settings.
"""
