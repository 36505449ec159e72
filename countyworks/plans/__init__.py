"""Batch jobs. Each takes a SparkSession and the location of the input tables and returns a DataFrame.

Jobs that write tables also accept a ``Warehouse`` and default to a scratch warehouse.
Each ``*_sql`` module holds DuckDB SQL reference implementations of its sibling module's jobs, used by the tests.
"""
