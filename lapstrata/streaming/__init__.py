"""Structured Streaming jobs that keep the layers up to date as files land."""
