"""Corpus preparation for language-model training: language ID, deduplication, scoring, mixing, packing and storage.

The operators take and return DataFrames. ``jobs`` applies each of them to the tables in a data directory.
"""
