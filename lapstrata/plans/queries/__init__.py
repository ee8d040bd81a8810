"""Predefined queries that run the load jobs.

Each query loads an export directory into a temporary lake using the same code as a scheduled
load, then returns the corresponding table or report.
"""
