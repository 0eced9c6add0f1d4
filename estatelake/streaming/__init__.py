"""Incremental ingestion with Structured Streaming: file drops, silver streams, refresh."""
