"""Structured Streaming jobs over the mark table and the mark change feed."""
