"""Structured Streaming jobs that keep a store's tables up to date and can be stopped safely at any time."""
