"""Capture server-wide database change logs and group them by table or transaction."""
