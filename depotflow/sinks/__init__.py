"""Data sinks: keyed Parquet and database tables, and append-only journals."""
