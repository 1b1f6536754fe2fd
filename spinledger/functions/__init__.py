"""Column expressions that use only Spark built-ins, so they work in batch and streaming queries."""
