"""Preparing text for language-model training: counting, filtering, deduplicating, packing."""
