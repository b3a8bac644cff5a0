"""Readers and writers for source tables, files, raw CSV text, databases and in-memory data."""
