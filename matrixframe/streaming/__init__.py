"""Structured Streaming jobs.

Each job takes streaming DataFrames and a directory for its tables and checkpoints, and returns a ``StreamJob``. When
recreated with the same directory, it resumes from its checkpoints without losing or duplicating input.
"""
