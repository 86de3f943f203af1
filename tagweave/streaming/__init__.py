"""Structured Streaming versions of the feed and the order aggregates."""
