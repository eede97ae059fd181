"""Domain-independent DataFrame operators that handle skew by never sending a large group to a single task."""
