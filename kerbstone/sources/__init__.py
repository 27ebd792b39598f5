"""Readers that load files, tables and feeds into DataFrames with explicit schemas."""
