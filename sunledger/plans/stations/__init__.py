"""Station-level queries: time series, data quality checks and neighbour analysis."""
