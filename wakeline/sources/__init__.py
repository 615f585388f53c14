"""Readers and schemas for CDC topics, source tables and event logs."""
