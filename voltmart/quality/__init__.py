"""Data quality checks for extracts, staging, stored keys and reports. Each returns its results as a DataFrame."""
