"""Counts and rankings over the merged map, deduplicated by element."""
