"""Tillstar builds a sales star schema and reports from retail order exports using Apache Spark."""

__version__ = "0.1.0"
