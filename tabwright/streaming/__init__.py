"""Structured Streaming jobs: incremental intake and running aggregates with saved progress."""
