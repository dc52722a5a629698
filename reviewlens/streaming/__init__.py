"""Structured Streaming jobs over arriving files (see ``jobs``)."""
