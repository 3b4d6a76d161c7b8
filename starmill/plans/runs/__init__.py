"""End-to-end pipelines from raw tables or CSV files to a persisted, validated star schema."""
