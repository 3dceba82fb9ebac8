"""DataFrame operators of discovery and masking. Each takes and returns
DataFrames and leaves the physical plan to Catalyst and AQE."""
