"""Readers for control files, Parquet feeds and delivered CSV files."""
