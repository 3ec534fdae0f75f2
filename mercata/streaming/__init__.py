"""Structured Streaming jobs: visit feeds and windows, log collection."""
