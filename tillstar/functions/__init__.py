"""Column expressions shared by every job. All are Spark built-ins; there are no UDFs."""
