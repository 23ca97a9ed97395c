"""DataFrame operators: each takes DataFrames (and parameters) and returns a
lazy DataFrame built from built-in Spark expressions."""
