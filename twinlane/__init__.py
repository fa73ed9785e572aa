"""Batch and streaming ELT for social media posts on Spark, with monitoring of downstream databases."""

__version__ = "0.2.0"
