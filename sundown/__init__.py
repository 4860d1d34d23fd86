"""Sundown forecasts circuit disconnect durations with Apache Spark."""

__version__ = "0.1.0"
