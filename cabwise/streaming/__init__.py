"""Structured Streaming jobs over arriving export files and trip revisions."""
