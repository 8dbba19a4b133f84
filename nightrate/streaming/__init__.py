"""Structured Streaming versions of the batch jobs, for incremental processing."""
