"""Readers and writers: Parquet tables, delimited text, XML record sets, saved models."""
