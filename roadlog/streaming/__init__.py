"""Structured Streaming jobs over the crash feed."""
