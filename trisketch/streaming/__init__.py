"""Restartable Structured Streaming jobs that count every row exactly once."""
