"""Reusable DataFrame operators over the marks mart."""
