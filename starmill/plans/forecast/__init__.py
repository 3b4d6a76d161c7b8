"""Forecast which scheduled flights will arrive late."""
