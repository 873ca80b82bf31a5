"""Corpus preparation for language-model training: filtering, deduplication, scoring, mixing, packing and search."""
