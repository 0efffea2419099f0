"""Readers and writers for dumps, tables, pair output and metrics files."""
