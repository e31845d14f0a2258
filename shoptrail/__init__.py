"""Clickstream analytics for web shops, built on Spark DataFrames."""

__version__ = "0.1.0"
