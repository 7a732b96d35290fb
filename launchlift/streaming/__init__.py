"""Structured Streaming jobs that keep study inputs current."""
