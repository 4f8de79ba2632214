"""Readers and writers: parquet tables, raw text exports, text result folders."""
