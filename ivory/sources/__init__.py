"""Readers and writers: raw vendor text files, Parquet table folders, JDBC."""
