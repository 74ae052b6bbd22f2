"""Structured Streaming jobs over the session and feedback topics."""
