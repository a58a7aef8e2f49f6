"""DataFrame operators per domain."""
