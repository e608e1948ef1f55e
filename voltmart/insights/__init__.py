"""Analyses beyond the six standard ones: market share, range and price, associations, geography and estimates."""
