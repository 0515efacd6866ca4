"""Column expressions. They take column names, run in the JVM and ignore the session time zone."""
