"""Corpus preparation for language-model training: deduplication, filtering,
scoring, mixing, token output and vector search over document tables."""
