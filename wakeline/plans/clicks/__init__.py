"""Windowed aggregations and watermark analysis for the click log."""
