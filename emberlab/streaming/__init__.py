"""Structured Streaming jobs that process the search service's feedback log."""
