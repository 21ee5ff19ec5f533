"""Preparing text corpora for training language models: filtering, deduplication, privacy, mixing and packing."""
