"""Join the replicated orders and customers."""
