"""Readers and writers: parquet tables, text lines, topics and CSV."""
