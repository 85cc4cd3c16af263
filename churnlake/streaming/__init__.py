"""Structured Streaming jobs: continuous request scoring and running monitors."""
