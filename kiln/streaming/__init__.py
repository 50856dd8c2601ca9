"""Structured Streaming: stateful handlers, idempotent sinks and the meter stream jobs."""
