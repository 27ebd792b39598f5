"""Streaming jobs. They accept input in any order and batching, and resume from their folder after a restart."""
