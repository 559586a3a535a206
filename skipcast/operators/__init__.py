"""Reusable DataFrame transformations: labels, histories, encoders, splits and metrics."""
