"""Checkpointed Structured Streaming jobs with exactly-once semantics across stops, crashes and restarts."""
