"""Queries on requests and the topic."""
