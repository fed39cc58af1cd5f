"""The ten published models, from cleaned sources to refined box scores."""
