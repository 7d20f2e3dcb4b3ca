"""Readers and writers for raw logger files, catalog exports and the stored Parquet tables."""
