"""I/O for CSV deliveries, source tables, the warehouse, scratch space and databases."""
