"""Masked pseudo-likelihood scoring: how well a corpus-trained network predicts each word from bidirectional context."""
