"""Player performance reports."""
