"""Output writers. They never overwrite or delete existing data."""
