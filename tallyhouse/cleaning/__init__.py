"""Clean raw text rows into the fact table and audit the rows that are removed."""
