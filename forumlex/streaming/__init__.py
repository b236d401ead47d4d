"""Structured Streaming jobs that incrementally update stored results as comment files arrive."""
