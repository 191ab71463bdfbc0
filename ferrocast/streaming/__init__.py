"""Structured Streaming jobs. A run with the same ``output`` resumes where the last one stopped."""
