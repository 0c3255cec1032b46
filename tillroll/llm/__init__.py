"""Preparing text corpora for language-model training: counting, filtering, matching, packing and search."""
