"""Loading, validating, merging and publishing data."""
