"""Corpus preprocessing for language-model training: filtering, deduplication and tokenization.

Nothing else in the library imports this package.
"""
