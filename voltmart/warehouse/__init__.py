"""The star schema: the clean table, six dimensions and the registration fact table."""
