"""Structured Streaming jobs that incrementally update tables as files and feed messages arrive.

Each job stores its checkpoint in its ``target`` and resumes from it when restarted with the same target.
"""
