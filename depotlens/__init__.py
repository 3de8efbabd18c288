"""Warehouse builds and dependency analytics for a software package archive, on PySpark."""

__version__ = "0.1.0"
