"""Structured Streaming jobs. Each returns a writer; the caller sets the checkpoint and trigger.

These jobs do not use watermarks because an archive must include rows that arrive months late.
"""
