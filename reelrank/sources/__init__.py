"""Readers and writers: explicit-schema Parquet tables and CSV files."""
