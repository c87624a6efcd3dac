"""Fitted models: price indices, location zones and estimates of values missing from the feeds."""
