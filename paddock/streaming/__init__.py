"""Structured Streaming jobs over the live timing feed and pit stops."""
