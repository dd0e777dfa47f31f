"""Column expressions composed from built-in Spark functions, without row-at-a-time Python UDFs."""
