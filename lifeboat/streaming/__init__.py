"""Structured Streaming jobs: running voyage counts and restartable manifest ingest."""
