"""Operators that prepare documents, web pages and embeddings as language-model training data."""
