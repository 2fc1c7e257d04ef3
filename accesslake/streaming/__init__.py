"""Structured Streaming jobs over delivered lines arriving as files."""
