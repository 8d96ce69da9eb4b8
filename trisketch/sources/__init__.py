"""Readers and writers for Parquet tables, edge files, line streams and scratch space."""
