"""DataFrame -> DataFrame operators composed from Spark's built-in operations."""
