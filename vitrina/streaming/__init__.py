"""Structured Streaming jobs over captured API responses (see ``captures``)."""
