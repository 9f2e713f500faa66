"""NumPy kernels that run inside a Spark task on one bounded tile of rows."""
