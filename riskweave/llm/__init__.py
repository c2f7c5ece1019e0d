"""Operators for preparing text corpora and conversations for language-model training."""
