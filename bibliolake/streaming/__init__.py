"""Structured Streaming over arriving dump files: incremental ingest and running counts."""
