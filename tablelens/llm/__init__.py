"""Operators that prepare text corpora for training language models.

Each module holds one operator on a DataFrame of documents; ``jobs`` reads a
folder of tables and applies them with production parameters.
"""
