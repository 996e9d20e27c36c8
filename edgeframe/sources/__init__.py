"""Readers and writers for Parquet tables, edge-list text, saved job results and updatable tables."""
