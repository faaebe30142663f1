"""Structured Streaming versions of the load, repeat-removal and summary jobs."""
