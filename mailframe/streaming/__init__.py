"""Structured Streaming jobs that incrementally update a store's tables.

Mail can arrive years late, so these jobs do not use watermarks, which would drop late data.
"""
