"""Column-level functions built from Spark's built-in expressions."""
