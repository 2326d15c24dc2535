"""Forecourt: a PySpark warehouse for car classified ads, from stored pages to reports."""

__version__ = "0.1.0"
