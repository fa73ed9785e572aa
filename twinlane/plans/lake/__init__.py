"""Queries on the raw data lake."""
