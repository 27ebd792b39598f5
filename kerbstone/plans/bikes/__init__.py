"""Analyses of bike station usage and of how stations relate to map data."""
