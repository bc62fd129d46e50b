"""Structured Streaming jobs that incrementally update the raw and curated tables."""
