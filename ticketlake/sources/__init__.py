"""Readers and writers for raw lines, CSV files, per-run datasets, serving tables and databases."""
