"""Table I/O: schemas, the source catalog and the data lake."""
