"""Operators for preparing text corpora: deduplication, filtering, scanning and packing."""
