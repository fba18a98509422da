"""Iterative numerical kernels that cannot be written as Spark expressions and run inside tasks."""
