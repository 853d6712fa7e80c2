"""Readers and writers: the four raw tables, text files, CSV and Parquet."""
