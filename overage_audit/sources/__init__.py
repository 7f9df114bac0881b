"""Readers and writers: the stored tables, export CSV files and committed
table snapshots."""
