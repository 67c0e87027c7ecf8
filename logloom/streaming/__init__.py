"""Structured Streaming jobs: log line ingest and incremental reports, rating ingest, scoring."""
