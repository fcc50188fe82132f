"""Structured Streaming jobs that keep the current tables upserted."""
