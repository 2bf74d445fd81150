"""Kerbside: taxi trip analytics on Spark, from raw meter files to reports and models."""

__version__ = "0.1.0"
