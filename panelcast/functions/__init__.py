"""Column expressions that use only Spark built-ins; nothing here runs Python on executors."""
