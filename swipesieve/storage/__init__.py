"""Workspaces and the Parquet tables that pass data between jobs."""
