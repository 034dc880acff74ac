"""Structured Streaming jobs whose output tables are eventually consistent with the batch results."""
