"""Structured Streaming jobs over the case-message topic."""
