"""Readers: declared-schema tables, message decoding, tolerant Parquet scans, logs and snapshots."""
