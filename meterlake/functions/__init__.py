"""Column and DataFrame helpers that use only Spark built-in functions, with no UDFs."""
