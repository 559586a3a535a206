"""Feature tables and end-to-end jobs, composed from the operators and models."""
