"""Reusable DataFrame transformations for composing query plans."""
