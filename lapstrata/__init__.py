"""Medallion pipelines (bronze, silver, gold) and motor racing analytics on plain Spark."""
