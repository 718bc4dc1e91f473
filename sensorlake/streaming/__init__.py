"""Structured Streaming jobs: ingest, exactly-once store, live dashboard refresh, running activity."""
