"""DataFrame transformations for cleaning, reporting and analysis."""
