"""Incremental ingestion of snapshot files with Structured Streaming."""
