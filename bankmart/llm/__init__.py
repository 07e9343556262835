"""Preparing text and embeddings for language-model training: near-duplicates,
tokens, language, quality, personal data, packing and sharding."""
