"""Ingestion of raw XML and CSV files into typed tables, and schema inference for those files."""
