"""Structured Streaming jobs over the route file and the airport change feed."""
