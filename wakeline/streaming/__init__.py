"""Structured Streaming jobs over the live feed, raw uploads and scoring requests."""
