"""Readers and writers for play logs, lookup tables, output tables and predictions."""
