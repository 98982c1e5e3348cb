"""Near-duplicate detection for embeddings, comparing vectors within spherical k-means cells."""
