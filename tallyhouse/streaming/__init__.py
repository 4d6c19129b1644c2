"""Structured Streaming jobs over order lines arriving in a landing folder."""
