"""Streaming jobs that update tables incrementally as extract files arrive.

Each function reads the files not yet processed for its output folder and returns the published
table. Calling it again with the same output folder resumes from the checkpoint.
"""
