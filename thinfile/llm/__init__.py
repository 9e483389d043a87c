"""Corpus preparation for language model training: scoring, filtering, deduplication and packing.

Nothing else in the library imports this subpackage.
"""
