"""Operators that turn raw web text into training data for language models.

Each module holds one operator with a general interface over a DataFrame of
documents, and a digest query of ``(spark, root)`` that applies it to the whole
``documents`` (or ``embeddings``) table under ``root``.
"""
