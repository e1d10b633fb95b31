"""Readers and writers for articles, CSV exports, word lists and stored results."""
