"""Structured Streaming jobs that update stored tables from the live feed."""
