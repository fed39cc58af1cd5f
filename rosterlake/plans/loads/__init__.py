"""Jobs that ingest API responses and downloaded files into the raw layer."""
