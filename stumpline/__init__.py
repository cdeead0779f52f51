"""A cricket data warehouse on Spark that loads JSON match files into a star schema for reporting."""

__version__ = "0.1.0"
