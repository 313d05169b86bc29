"""Operators for preparing language-model training data: dedup, language, privacy, mixing, packing."""
