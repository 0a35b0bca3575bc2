"""Structured Streaming jobs with checkpointed state and durable sinks."""
