"""Column-level helpers. Most return Spark SQL expression strings."""
