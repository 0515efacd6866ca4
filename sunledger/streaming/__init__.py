"""Structured Streaming queries. Each stores its checkpoint and output under one directory."""
