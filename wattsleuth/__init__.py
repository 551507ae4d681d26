"""Detect likely electricity theft in monthly meter readings with Apache Spark."""

__version__ = "0.1.0"
