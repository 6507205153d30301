"""Readers and writers for tables, CSV files, reports and published outputs."""
