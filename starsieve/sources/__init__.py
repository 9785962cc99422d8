"""Readers and writers for Parquet tables, raw text files, saved models and versioned stores."""
