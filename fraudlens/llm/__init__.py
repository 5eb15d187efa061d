"""Operators that prepare text, web pages and embeddings as model training data.

Each module holds one operator and the job that applies it to its table. Nothing in
the rest of the library depends on this package.
"""
