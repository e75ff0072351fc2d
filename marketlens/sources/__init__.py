"""Readers and writers for Parquet tables, CSV files and upsertable tables."""
