"""Load CSV deliveries into raw tables, and inspect deliveries and raw tables."""
