"""Tokenisation and token counting with public vocabularies."""
