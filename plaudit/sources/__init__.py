"""Readers and writers for tables, raw files and stored results."""
