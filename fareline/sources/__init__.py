"""Sources: Parquet trip tables, CSV export lines, API pages and broker messages."""
