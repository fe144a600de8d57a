"""Structured Streaming jobs over landing folders of bar files."""
