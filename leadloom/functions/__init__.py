"""Column expressions composed of built-in Spark functions. Each accepts columns or column names."""
