"""Text corpus preparation for language-model training: archives, filtering, scoring, deduplication and batching.

This package depends on the rest of the library, which never imports it.
"""
