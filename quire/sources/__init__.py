"""Readers and writers: Parquet tables, pipe-delimited feeds and JDBC."""
