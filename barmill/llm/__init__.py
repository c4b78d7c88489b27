"""Operators that prepare language model training data from a text corpus."""
