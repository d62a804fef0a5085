"""Structured Streaming jobs that ingest and monitor rows as they arrive."""
