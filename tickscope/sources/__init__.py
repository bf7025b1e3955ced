"""Readers and writers: Parquet tables, tick CSV folders, metrics extracts, line files."""
