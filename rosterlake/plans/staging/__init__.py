"""Partition maintenance: monthly rollups, staging tables, backfills, exports and refresh."""
