"""Structured Streaming jobs over the device event feed."""
