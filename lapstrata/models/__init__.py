"""Spark ML models for podium probability, race pace and driver segmentation."""
