"""Whole jobs over a folder of raw tables: each function takes a session and
the folder holding the raw Parquet tables and returns a DataFrame."""
