"""Operators for preparing language-model training corpora: filtering, deduplication, packing, search."""
