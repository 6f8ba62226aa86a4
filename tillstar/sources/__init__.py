"""Readers and writers for raw exports, CSV files and tables that support upserts."""
