"""Readers of the landed tables: Parquet tables, sample CSV files, reference files."""
