"""Operators for preparing language-model training data: de-duplication, search, sharding, screening, encoding, mixing."""
