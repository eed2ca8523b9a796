"""Incremental result updates with Structured Streaming.

No watermarks are used: every row must be counted exactly once, however late it or its duplicates arrive.
"""
