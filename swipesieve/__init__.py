"""Batch and streaming fraud scoring of card payments on Apache Spark."""

__version__ = "0.1.0"
