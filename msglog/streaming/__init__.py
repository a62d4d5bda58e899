"""Structured Streaming jobs over the archive: readers, sinks and stored positions."""
