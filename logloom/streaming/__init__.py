"""Structured Streaming forms of the jobs. Every stream keeps a checkpoint,
so a restart resumes from the last committed offsets and state."""
