"""Sinks: CSV exports, database tables and Parquet tables with idempotent writes."""
