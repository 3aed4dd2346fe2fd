"""Readers and writers: text lines, Parquet tables, CSV records, TSV reports."""
