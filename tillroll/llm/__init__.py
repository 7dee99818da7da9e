"""Preparation of language-model training text on Spark: cleaning, deduplication, packing and archives."""
