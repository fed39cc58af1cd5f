"""Tables with one row per key or validity interval, and the merges that maintain them."""
