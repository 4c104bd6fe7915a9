"""Spark ML models that predict attributes missing from scan results."""
