"""Schemas and I/O for Parquet files, relational databases and stored tables."""
