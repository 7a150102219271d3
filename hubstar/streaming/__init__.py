"""Structured Streaming jobs over the raw delivery log."""
