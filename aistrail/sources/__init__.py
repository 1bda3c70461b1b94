"""Readers: Parquet tables, CSV text, archives, index pages and geodatabase points."""
