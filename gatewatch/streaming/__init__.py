"""Structured Streaming jobs: continuous detection, continuous features and live lookups."""
