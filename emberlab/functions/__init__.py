"""Column expressions, plus a few scalar helpers for operations that have no Spark built-in."""
