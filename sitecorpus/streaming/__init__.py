"""Structured Streaming jobs that incrementally update tables as responses, builds and calls arrive."""
