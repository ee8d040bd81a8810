"""Column expressions for scalar values and CSV cells."""
