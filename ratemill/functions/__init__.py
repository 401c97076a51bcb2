"""Column expressions for timestamps, rates and monetary amounts."""
