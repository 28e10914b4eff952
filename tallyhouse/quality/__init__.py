"""Data-quality checks on raw rows and files, and analyses of their history."""
