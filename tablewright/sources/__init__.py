"""Readers and writers for CSV files and directories, the data dictionary and keyed Parquet tables."""
