"""The eight UV and melanoma reports, as individual queries and as a complete job."""
