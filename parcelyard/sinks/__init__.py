"""Writers for versioned Parquet tables, CSV exports and named text files."""
