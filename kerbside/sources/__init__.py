"""Readers and writers for Parquet tables, raw CSV files, GeoJSON and incremental tables."""
