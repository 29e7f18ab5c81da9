"""Batch jobs over the lending tables.

Each ``x_sql`` module holds the DuckDB reference queries used to test the jobs in ``x``.
"""
