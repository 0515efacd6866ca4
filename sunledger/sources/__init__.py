"""Sources and sinks: Parquet tables, CSV files, topics and persisted results."""
