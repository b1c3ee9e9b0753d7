"""Incremental and streaming refresh of staging tables."""
