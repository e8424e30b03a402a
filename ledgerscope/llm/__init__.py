"""Preparation of text corpora for language-model training."""
