"""Data sources and sinks: folders, topics and tables."""
