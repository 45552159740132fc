"""Structured Streaming jobs that update stored tables as invoice lines arrive."""
