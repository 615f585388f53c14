"""Search the index and match saved queries."""
