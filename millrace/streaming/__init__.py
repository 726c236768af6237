"""Structured Streaming helpers that make table writes exactly-once."""
