"""Batch jobs that orchestrate transformations, write the output tables and report the results."""
