"""Readers and writers for Parquet tables, delivered CSV files, CSV exports and published versions."""
