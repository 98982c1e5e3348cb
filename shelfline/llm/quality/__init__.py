"""Text quality rules based on word counts, repetition and how efficiently public vocabularies tokenize a text."""
