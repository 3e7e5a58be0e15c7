"""Column expressions for the per-value rules of the load."""
