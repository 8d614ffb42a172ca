"""Structured Streaming jobs with checkpoints that survive a restart."""
