"""Readers and writers for plant tables, gauge files, workbooks, databases, Parquet and CSV."""
