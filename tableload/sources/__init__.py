"""Reading and writing: JSON-lines feeds, Parquet tables and partitions, folder trees of files."""
