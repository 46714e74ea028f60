"""Taxi trip pipeline on Spark: bronze, silver and gold layers, with quality checks and analytics."""

__version__ = "0.2.0"
