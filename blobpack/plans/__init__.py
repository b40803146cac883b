"""End-to-end jobs. Each takes DataFrames, stores and output directories as arguments."""
