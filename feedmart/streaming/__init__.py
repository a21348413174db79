"""Structured Streaming jobs over the growing landing listing."""
