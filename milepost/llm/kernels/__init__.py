"""NumPy kernels that process a bounded batch of rows within one task. Spark partitions and combines the work."""
