"""Data quality checks and cardinality estimates for source data."""
