"""Structured Streaming jobs that update tables incrementally as records arrive.

No job sets a watermark, because late records must never be dropped. Results therefore do not depend on
arrival order, batch sizes or restarts.
"""
