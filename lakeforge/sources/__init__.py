"""Readers and writers: Parquet tables, CSV, JSON lines, text and binary files."""
