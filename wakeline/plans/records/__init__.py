"""Decode, validate and encode change records and patches."""
