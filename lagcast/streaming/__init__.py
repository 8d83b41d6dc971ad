"""Structured Streaming jobs. Each stores its tables and checkpoint in one output directory and resumes from it."""
