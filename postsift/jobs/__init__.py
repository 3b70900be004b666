"""Batch jobs: entry points that read sources, apply operators and write tables."""
