"""Readers and writers for source tables, delimited extracts and stored Parquet tables."""
