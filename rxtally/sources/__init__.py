"""Readers for JSON and CSV input files and Parquet tables."""
