"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)``.

Queries that write tables or run streams use a new directory under ``spark.checkpoint.dir``.
"""
