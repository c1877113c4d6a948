"""Structured Streaming jobs that incrementally update stored results as crime counts and requests arrive."""
