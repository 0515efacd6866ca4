"""Batch and streaming analytics for UV exposure and melanoma on Apache Spark."""
