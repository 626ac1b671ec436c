"""Readers and writers: CSV files, daily feeds, Parquet tables and relational databases."""
