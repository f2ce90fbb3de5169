"""Readers and writers for workflow history: Parquet tables, text exports, databases and streams."""
