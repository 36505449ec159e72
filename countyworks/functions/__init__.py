"""Column expressions. All of them compile to Spark built-ins."""
