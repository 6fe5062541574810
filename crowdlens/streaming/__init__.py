"""Structured Streaming jobs over the landed signal feed."""
