"""Column-level helpers that take and return Spark SQL expression strings."""
