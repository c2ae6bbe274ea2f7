"""Structured Streaming jobs over the ratings table and rating drop files."""
