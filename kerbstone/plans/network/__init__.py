"""Graph jobs for the road network, routes between stations, nested relations and bike flows."""
