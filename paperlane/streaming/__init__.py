"""Structured Streaming jobs: incremental inbox processing and live state tables."""
