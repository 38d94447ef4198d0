"""Scheduled jobs. Each takes its data locations as arguments and is idempotent."""
