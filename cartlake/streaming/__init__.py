"""Structured Streaming jobs. All jobs are checkpointed, and none drops late-arriving messages."""
