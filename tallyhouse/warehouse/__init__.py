"""The warehouse produced by a load: its tables, data marts and integrity constraints."""
