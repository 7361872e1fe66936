"""Structured Streaming: landing, curation and continuously refreshed marts."""
