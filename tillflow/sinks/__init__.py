"""Sinks for Parquet tables, relational tables and CSV files. All writes can be retried."""
