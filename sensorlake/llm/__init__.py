"""Preparation of text corpora for training language models: cleaning, deduplication, filtering, encoding.

Every module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a dataset folder.  Nothing outside this package imports it.
"""
