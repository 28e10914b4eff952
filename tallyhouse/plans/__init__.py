"""Batch jobs that write data: the daily load, merges, backfills and releases."""
