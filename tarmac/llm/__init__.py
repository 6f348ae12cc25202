"""Preparing text corpora for training language models: filtering, deduplication, search and packing."""
