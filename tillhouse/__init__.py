"""Retail catalog, stock and sales jobs for Spark."""

__version__ = "0.1.0"
