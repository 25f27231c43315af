"""Structured Streaming jobs. Each takes a subscription and output paths and returns the running query."""
