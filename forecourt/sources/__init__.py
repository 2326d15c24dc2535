"""Readers and writers for crawled pages, CSV files, Parquet tables and relational databases."""
