"""Batch lane jobs that move data between stores and are safe to retry."""
