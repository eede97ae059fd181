"""Tables that are updated incrementally as new data arrives."""
