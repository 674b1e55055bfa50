"""Structured Streaming jobs over the message feed: ingest, enrichment and stateful step checks."""
