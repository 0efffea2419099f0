"""Streaming jobs that incrementally update stored results as files, edits or pairs arrive."""
