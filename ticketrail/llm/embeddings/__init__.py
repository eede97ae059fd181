"""Near-duplicate detection for embeddings using exact cosine similarity."""
