"""Structured Streaming jobs over arriving flight files."""
