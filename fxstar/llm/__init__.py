"""Cleaning, deduplicating and mixing text corpora for language-model training."""
