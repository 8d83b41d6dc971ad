"""NumPy kernels for operations with no Spark built-in. Tasks run them on one Arrow batch or one bounded group."""
