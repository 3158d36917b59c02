"""Structured Streaming jobs: upserting ingest with saved progress and restartable state."""
