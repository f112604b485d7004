"""Spark ML models trained on the listings."""
