"""Readers and writers for tables, CSV files, drop folders and message topics."""
