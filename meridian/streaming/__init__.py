"""Structured Streaming jobs that keep results up to date as rows arrive."""
