"""Preparing text for language-model training: deduplication, scoring, tokens, packing and search."""
