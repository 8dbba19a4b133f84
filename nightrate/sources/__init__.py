"""Readers and writers for Parquet tables, CSV folders, uploaded exports and prediction files."""
