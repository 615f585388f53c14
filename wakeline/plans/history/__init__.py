"""Reconstruct historical state from change records."""
