"""Spark ML models trained on record descriptions."""
