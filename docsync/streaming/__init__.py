"""Structured Streaming loops over the change feeds and indexer replies."""
