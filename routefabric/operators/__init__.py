"""Catalog, graph, route-search, airline, quality and change-feed operators."""
