"""Retail demand analytics on Spark: from raw shop feeds to forecasts and supplier orders."""

__version__ = "0.1.0"
