"""Operators for preparing text corpora: tokenizing, filtering, deduplicating, packing and search."""
