"""Structured Streaming jobs over arriving export elements."""
