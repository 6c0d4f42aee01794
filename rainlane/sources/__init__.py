"""Readers and writers for tables, uploaded CSV files, reports and temporary data."""
