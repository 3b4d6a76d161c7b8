"""Build, load and validate a flight punctuality star schema on Spark."""

__version__ = "0.1.0"
