"""Readers and writers for input tables, raw downloads, CSV files and Parquet tables."""
