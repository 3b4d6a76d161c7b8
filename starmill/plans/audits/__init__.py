"""Audits for data that is dropped, duplicated or unmatched between the sources and the fact table."""
