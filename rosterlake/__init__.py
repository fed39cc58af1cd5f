"""A fantasy baseball lakehouse on Spark that tracks player ownership, salaries and points."""

__version__ = "0.1.0"
