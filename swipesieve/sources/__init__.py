"""Readers and writers for Parquet tables, CSV exports and JSON Lines directories."""
