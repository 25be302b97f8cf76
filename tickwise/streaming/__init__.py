"""Structured Streaming jobs over landed pages."""
