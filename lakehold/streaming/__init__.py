"""Structured Streaming versions of the ingest and aggregate jobs."""
