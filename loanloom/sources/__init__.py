"""Readers and writers: CSV, Parquet zones, versioned tables and warehouses."""
