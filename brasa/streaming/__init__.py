"""Structured Streaming jobs over the ticket exports."""
