"""Report and data-quality operators: pure functions from DataFrames to a DataFrame."""
