"""Structured Streaming jobs for intake scoring and baseline monitoring."""
