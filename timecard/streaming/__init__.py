"""Structured Streaming jobs: response ingest and continuous sync."""
