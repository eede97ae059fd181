"""Near-duplicate detection and removal using a Jaccard self-join on word shingles with a MinHash LSH forest."""
