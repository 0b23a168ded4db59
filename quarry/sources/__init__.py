"""Readers and writers: parquet tables, raw line tables, CSV, JSON Lines and text."""
