"""Ingest downloaded extracts and delivered files into the typed staging table."""
