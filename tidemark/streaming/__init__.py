"""Structured Streaming ingest of the event feed and its running summaries."""
