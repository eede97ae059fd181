"""Analyses implemented as DataFrame transformations. `flows` connects them to a warehouse."""
