"""Structured Streaming jobs: report refresh, daily counts, feed ingest, listing snapshot."""
