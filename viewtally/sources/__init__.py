"""Readers for the JSON log folder and the Parquet tables."""
