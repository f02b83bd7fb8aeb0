"""DataFrame operators: each takes DataFrames and returns DataFrames, with no I/O."""
