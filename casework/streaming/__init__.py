"""Structured Streaming jobs over landed raw rows and feed pages."""
