"""End-to-end jobs. Each takes input DataFrames and writes to an output directory without overwriting results."""
