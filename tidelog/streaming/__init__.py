"""Structured Streaming jobs: the incremental feed ingest with its health and breaker."""
