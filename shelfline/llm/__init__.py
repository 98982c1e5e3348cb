"""Text corpus preparation for language model training: filtering, deduplication, redaction, mixing and packing.

Nothing else in Shelfline depends on this package. See its README for the operators and how to run them.
"""
