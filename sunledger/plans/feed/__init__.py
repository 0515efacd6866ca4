"""Batch analysis of stored messages and API responses."""
