"""Detect missing, duplicate and anomalous changes."""
