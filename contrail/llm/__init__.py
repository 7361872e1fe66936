"""Preparation of language-model training data: cleaning, deduplication, filtering, formatting and packing."""
