"""Structured Streaming versions of the feeds: trades and landed responses."""
