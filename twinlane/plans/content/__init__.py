"""Queries on the content of the stored posts."""
