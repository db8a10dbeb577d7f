"""Structured Streaming jobs: raw landing, bronze building, stream parsing and counts."""
