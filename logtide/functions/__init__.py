"""Built-in column expressions for access-log fields, addresses and replies."""
