"""Versioned Parquet tables and their write operations."""
