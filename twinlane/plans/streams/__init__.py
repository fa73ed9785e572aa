"""Queries that replay a stored table through a streaming job."""
