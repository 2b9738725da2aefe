"""Structured Streaming jobs: ingest with quarantine and counts, live aggregates, continuous upsert, tap."""
