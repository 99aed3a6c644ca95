"""Listing analytics and flat valuation on Apache Spark."""

__version__ = "0.1.0"
