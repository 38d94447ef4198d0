"""Column expressions for log fields, using only built-in Spark functions."""
