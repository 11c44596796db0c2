"""Structured Streaming jobs, idempotent sinks and keyed-state processors."""
