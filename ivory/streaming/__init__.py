"""Structured Streaming jobs over arriving quote records."""
