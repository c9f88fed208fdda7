"""Table sources: Parquet table folders, headed CSV exports and catalogs."""
