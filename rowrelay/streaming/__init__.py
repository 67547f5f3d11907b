"""Structured Streaming jobs. Each resumes from its own checkpoint and tolerates a replayed batch."""
