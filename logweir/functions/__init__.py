"""Column expressions for text, time and JSON. All use built-in Spark functions and ignore the session time zone."""
