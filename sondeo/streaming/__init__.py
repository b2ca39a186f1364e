"""Continuous ingestion of poll sheet rows with Structured Streaming."""
