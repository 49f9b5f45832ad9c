"""Readers and writers: Parquet and CSV tables, landed snapshot files."""
