"""Structured Streaming jobs that update tables as report rows arrive."""
