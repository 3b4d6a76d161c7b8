"""Staging layer: one cleaned, typed table per raw source."""
