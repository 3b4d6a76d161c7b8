"""Streaming jobs that load deliveries into the staging and fact tables and maintain running aggregates."""
