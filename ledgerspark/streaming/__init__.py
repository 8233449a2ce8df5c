"""Structured Streaming jobs over uploaded time-entry lines."""
