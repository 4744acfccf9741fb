"""Readers, writers and table helpers: Parquet tables, CSV and text lines, JDBC, versioned tables."""
