"""Structured Streaming jobs over landing folders of feed messages and export files."""
