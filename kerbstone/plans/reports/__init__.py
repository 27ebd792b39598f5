"""Standard reports, computed directly from map XML and trip CSV files."""
