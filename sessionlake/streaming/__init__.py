"""Structured Streaming jobs: replica and marts kept current as documents arrive."""
