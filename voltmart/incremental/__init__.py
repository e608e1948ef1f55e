"""Incremental updates to the register and the star schema."""
