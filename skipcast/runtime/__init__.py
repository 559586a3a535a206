"""Spark session setup, shared storage and size limits used by all jobs."""
