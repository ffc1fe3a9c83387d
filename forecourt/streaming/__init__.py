"""Structured Streaming jobs that incrementally update tables as pages, listings and runs arrive."""
