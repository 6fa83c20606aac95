"""Structured Streaming versions of the ingest and Gold maintenance jobs."""
