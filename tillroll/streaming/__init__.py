"""Structured Streaming jobs over the purchase feed."""
