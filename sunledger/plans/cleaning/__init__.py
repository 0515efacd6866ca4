"""Queries that repair malformed records and correct sensor errors."""
