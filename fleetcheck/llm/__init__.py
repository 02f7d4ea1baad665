"""Operators that turn raw web text into training data: extraction, filtering,
deduplication, tokenising and search over large tables of documents."""
