"""Structured Streaming jobs. Each resumes from its checkpoint with exactly-once semantics."""
