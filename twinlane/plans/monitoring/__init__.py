"""Queries on the monitored databases."""
