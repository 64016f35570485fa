"""Batch and streaming inputs: parquet tables, text lines and message topics."""
