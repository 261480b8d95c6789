"""Structured Streaming jobs over arriving trip and delivery files."""
