"""Table-level operators: each takes and returns whole DataFrames."""
