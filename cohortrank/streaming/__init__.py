"""Structured Streaming jobs: continuous landing, keyed upserts and incremental features."""
