"""Structured Streaming jobs: replication into keyed tables, dedup, ingest, dashboards."""
