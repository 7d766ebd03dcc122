"""Writers for Parquet tables with upsert support, CSV exports and relational databases."""
