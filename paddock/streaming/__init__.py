"""Structured Streaming jobs: continuous loads and live state tables over arriving files."""
