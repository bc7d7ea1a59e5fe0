"""Structured Streaming jobs that read from the landing zone."""
