"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of texts; ``jobs`` applies them to stored tables.
Nothing outside this package imports it.
"""
