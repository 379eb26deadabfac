"""Operators for building language-model training data: cleaning, scoring, mixing and sharding text corpora."""
