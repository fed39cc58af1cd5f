"""Batch jobs.

Each job is a function that takes a SparkSession and the source data directory. Jobs that persist
data also take ``lake_dir``; if it is omitted, they use a temporary lake that lasts for the lifetime
of the Spark application. The underlying transformations take and return DataFrames.
"""
