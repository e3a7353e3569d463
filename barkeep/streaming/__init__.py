"""Structured Streaming jobs over landed bar files and arriving responses."""
