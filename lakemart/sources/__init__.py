"""Readers and writers: source snapshots, landing CSV, curated Parquet, JDBC and the catalog."""
