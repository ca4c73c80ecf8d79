"""Streaming runners, idempotent sinks and keyed-state operators."""
