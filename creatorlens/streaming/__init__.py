"""Structured Streaming jobs over landing and export tables."""
