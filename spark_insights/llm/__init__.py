"""Preparation of language-model training data: cleaning, deduplication, token counts, packing and sharding."""
