"""Readers: stored Parquet tables, JSON record files, CSV, numeric text and JDBC."""
