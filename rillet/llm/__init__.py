"""Operators that turn raw text corpora, web pages and embeddings into training data."""
