"""Monitoring, audit and analytics reports. Each report takes DataFrames and returns a DataFrame."""
