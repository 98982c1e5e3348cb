"""Exact substring deduplication of a corpus using suffix arrays."""
