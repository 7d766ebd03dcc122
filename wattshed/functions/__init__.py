"""Column expressions. All use only Spark built-ins, and none depends on the session time zone."""
