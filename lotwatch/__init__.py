"""Competitor price monitoring for vehicle dealers, on Apache Spark."""

__version__ = "0.1.0"
