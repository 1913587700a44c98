"""Kernels that run inside Spark tasks, on one batch of rows at a time.

This package is shipped to the executors, so it must not import from the rest of the library.
"""
