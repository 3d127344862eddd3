"""Sinks: write strategies for Parquet tables (replace, append, window replace, merges)."""
