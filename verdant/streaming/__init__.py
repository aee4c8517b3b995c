"""Structured Streaming jobs: files appended to a folder are processed once,
with checkpoints, and the results published as tables."""
