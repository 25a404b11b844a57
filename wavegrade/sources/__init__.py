"""Data sources and sinks: Parquet tables, text files and SQL databases."""
