"""Preparation of language-model training data: filtering, near-duplicate removal, retrieval, formatting, encoding."""
