"""Structured Streaming jobs: landing, running roll-ups and current versions."""
