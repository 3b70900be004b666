"""Structured Streaming jobs. Each run processes newly available data and then stops."""
