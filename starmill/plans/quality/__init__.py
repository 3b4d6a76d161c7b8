"""Declarative data quality checks for the source tables and the star schema."""
