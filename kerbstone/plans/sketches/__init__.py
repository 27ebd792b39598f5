"""Approximate queries using mergeable sketches, for cases where an exact result would shuffle every distinct value."""
