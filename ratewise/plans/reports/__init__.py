"""SQL reports shipped with the package (Spark SQL dialect)."""
