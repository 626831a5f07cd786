"""Report transformations. Each takes one or more DataFrames and returns a DataFrame."""
