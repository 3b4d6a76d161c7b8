"""The flight fact table: row construction, load strategies and repairs."""
