"""Readers and writers for tab-separated text, Parquet tables and tables that support upserts."""
