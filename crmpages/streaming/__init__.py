"""Structured Streaming jobs over the activity table and its change feed."""
