"""Preparing training text and vectors for language models: filtering, scoring, deduplication, packing, search."""
