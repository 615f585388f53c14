"""Merge, update, size and export operations on a stored index."""
