"""Structured Streaming jobs over the flight status message stream."""
