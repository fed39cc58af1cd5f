"""Column expressions for string and payload parsing, name normalization, dates and scoring."""
