"""Storage layer: scratch folders, versioned Parquet tables and the catalog."""
