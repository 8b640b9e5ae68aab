"""Preparing text corpora for language-model training: extraction, cleaning, deduplication, search and packing."""
