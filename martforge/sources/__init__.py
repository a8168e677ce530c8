"""Readers and writers: raw tables, CSV, Parquet, JDBC and the catalog."""
