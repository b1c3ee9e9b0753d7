"""Derived columns built from Spark expressions."""
