"""Column expressions that use only built-in Spark functions, so they need no Python worker."""
