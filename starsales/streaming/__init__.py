"""Structured Streaming jobs over the order feed."""
