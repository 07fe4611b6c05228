"""Preparing text corpora for language-model training.

Filtering, deduplication, tokenizing, formatting and packing of documents,
each an operator on DataFrames in a module of its own. ``jobs`` holds the
same operators as runs over stored tables. Nothing outside this subpackage
depends on it.
"""
