"""Structured Streaming jobs over the broker's log messages and landing folders."""
