"""Structured Streaming ingest over landed payload files."""
