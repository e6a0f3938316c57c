"""Column expressions and schema helpers that use only built-in Spark functions."""
