"""A sales data warehouse with data quality tests and business reports, built on PySpark."""

__version__ = "0.1.0"
