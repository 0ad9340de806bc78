"""Readers and writers: declared-schema table scans, CSV files and forecast export."""
