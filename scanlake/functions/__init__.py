"""Column expressions that use only Spark built-ins and do not depend on the session time zone."""
