"""Output sinks: files, restart-safe tables, the search index and an external search service."""
