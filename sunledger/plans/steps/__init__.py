"""Individual steps of the reports and the live job, exposed as standalone queries."""
