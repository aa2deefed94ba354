"""Readers and writers: Parquet tables, the raw feeds, the warehouse store and extracts."""
