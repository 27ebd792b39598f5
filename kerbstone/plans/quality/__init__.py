"""Data quality checks for broken, unused, duplicate or misspelt elements in the merged map."""
