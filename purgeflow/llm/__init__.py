"""Operators for preparing text corpora: tokens, languages, quality, duplicates, packing and sharding."""
