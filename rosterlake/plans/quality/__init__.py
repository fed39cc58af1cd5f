"""Data profiling, audits and data quality tests for the source tables."""
