"""Readers and writers: Parquet tables, topics, the fact store, the raw event store and CSV extracts."""
