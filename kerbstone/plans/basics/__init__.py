"""Simple queries that each exercise a single building block. They double as usage examples."""
