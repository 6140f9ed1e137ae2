"""Structured Streaming jobs over the summary log."""
