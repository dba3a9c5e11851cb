"""Structured Streaming jobs: staging ingest, enrichment into the fact, rollups, replay."""
