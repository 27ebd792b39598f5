"""Models trained on map and trip data, using Spark ML or plain aggregation."""
