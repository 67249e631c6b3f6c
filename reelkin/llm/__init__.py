"""Corpus preparation for language model training: filtering, deduplication, scanning and tokenization."""
