"""Readers and writers for raw JSON, Parquet zones, the catalog and exported results."""
