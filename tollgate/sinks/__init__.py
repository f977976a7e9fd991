"""Writers of result tables: header CSV, JSON records, text lines, Parquet."""
