"""Data sources: CSV drop folders and Parquet tables."""
