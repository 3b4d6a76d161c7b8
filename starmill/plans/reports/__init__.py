"""Punctuality reports over staged flights.

Reports pre-aggregate flights by code and then join labels onto the small result, so a skewed key
such as a hub airport or a placeholder tail number contributes only a few rows to any join.
"""
