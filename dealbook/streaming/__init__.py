"""Structured Streaming and incremental-merge jobs over landed lead records."""
