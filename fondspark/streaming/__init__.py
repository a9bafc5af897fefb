"""Structured Streaming jobs: a record snapshot kept current, and edit sheets processed as they arrive."""
