"""Benchmark contamination detection: SimHash over item-sized windows, followed by exact shingle verification."""
