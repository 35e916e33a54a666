"""Structured Streaming jobs that incrementally update tables during live matches."""
