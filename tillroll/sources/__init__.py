"""Readers for the purchase tables (batch) and the purchase feed (stream)."""
