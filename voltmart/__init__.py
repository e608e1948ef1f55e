"""A Spark warehouse for electric-vehicle registrations: ingestion, star schema, reports and maintenance."""

__version__ = "0.1.0"
