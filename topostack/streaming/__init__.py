"""Structured Streaming jobs for incoming files, feature changes and map requests."""
