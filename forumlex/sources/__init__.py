"""Readers and writers for named tables, CSV files, scratch tables and incremental tables."""
