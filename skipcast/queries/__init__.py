"""Predefined queries over a directory of tables.

Each query takes a SparkSession and the directory and returns a DataFrame. Queries that write data
use a new directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module
with reference DuckDB SQL for its deterministic queries; the tests compare the results.
"""
