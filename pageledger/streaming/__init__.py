"""Structured Streaming jobs: continuous ingest, the stateful rate limit, live views."""
