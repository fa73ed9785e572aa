"""Queries that load or audit the serving table."""
