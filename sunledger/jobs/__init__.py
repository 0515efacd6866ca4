"""End-to-end jobs that take paths or addresses and write their results."""
