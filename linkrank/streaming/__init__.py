"""Structured Streaming jobs over dump lines and the edit feed."""
