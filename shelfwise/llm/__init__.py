"""Operators for preparing text corpora: deduplication, filtering, tokenizing, packing."""
