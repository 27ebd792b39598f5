"""Jobs that use node coordinates: lengths, areas, densities and containment."""
