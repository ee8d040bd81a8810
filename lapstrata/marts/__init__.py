"""Transformations that build the gold tables from current rows."""
