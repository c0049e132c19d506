"""Preparing text collections for model training: filtering, deduplication, mixing, packing, search."""
