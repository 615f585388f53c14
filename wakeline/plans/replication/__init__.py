"""Replicate a table's change topic into an index."""
