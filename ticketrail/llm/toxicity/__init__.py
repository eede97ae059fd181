"""Toxicity scoring with a bidirectional GRU applied to overlapping sliding windows of each text."""
