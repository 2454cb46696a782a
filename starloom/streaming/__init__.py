"""Structured Streaming versions of the play-log jobs."""
