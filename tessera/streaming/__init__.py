"""Structured Streaming jobs: ingest and audit raw files as they land, and track download outcomes."""
