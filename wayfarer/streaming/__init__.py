"""Structured Streaming jobs over the landed vehicle feed."""
