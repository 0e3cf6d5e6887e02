"""Readers and writers for CSV exports, Parquet tables, the warehouse and shared scratch storage."""
