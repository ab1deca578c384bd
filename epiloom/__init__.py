"""Load, explore and forecast daily epidemic reports with PySpark."""

__version__ = "0.1.0"
