"""Structured Streaming jobs over sample rows arriving as files."""
