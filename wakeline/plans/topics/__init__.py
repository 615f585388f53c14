"""Archive and monitor the change topics."""
