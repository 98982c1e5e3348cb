"""Parsing, validation and deduplication of scraped listings."""
