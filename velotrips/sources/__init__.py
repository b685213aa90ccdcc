"""Readers and writers: landing tables, CSV folders, ZIP archives, the Parquet store, catalog tables."""
