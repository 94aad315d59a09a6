"""Structured Streaming jobs over export lines as they land."""
