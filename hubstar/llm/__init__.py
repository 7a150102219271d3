"""Preparing text corpora for training language models: filtering, deduplication, mixing, tokenizing and packing."""
