"""Operators that prepare web pages and documents as language-model training data."""
