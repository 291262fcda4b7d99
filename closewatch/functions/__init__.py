"""Column expressions. Each takes column names and uses only built-in Spark functions."""
