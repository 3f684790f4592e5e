"""Readers and writers: Parquet tables, all-text CSV, raw CSV line tables."""
