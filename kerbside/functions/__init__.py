"""Column expressions for timestamps, text, JSON and coordinates, using only Spark built-in functions."""
