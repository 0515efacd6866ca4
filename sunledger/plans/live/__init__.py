"""Streaming jobs that run until all stored input has been processed."""
