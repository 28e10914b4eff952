"""Storage layer: Parquet tables, catalog registration and scratch space."""
