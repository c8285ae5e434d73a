"""Table operators built from Spark DataFrame operations."""
