"""Structured Streaming jobs over the live account snapshot feed."""
