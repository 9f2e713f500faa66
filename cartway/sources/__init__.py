"""Data I/O: schemas, Parquet tables, CSV files and stored tables."""
