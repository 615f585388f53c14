"""Standalone queries for the individual replication, search and windowing steps."""
