"""Batch jobs that run plans against stored data and are safe to retry after a failure."""
