"""Queries on the archive of raw records."""
