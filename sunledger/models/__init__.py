"""Statistical models. Spark aggregates the data; NumPy solves for the few coefficients."""
