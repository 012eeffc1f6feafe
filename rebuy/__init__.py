"""Repeat-purchase analytics on Spark: predict 90-day customer repurchases from invoice lines."""

__version__ = "0.1.0"
