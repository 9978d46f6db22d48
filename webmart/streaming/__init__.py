"""Structured Streaming jobs that update tables incrementally as event files arrive.

Events can arrive days late, so no job uses a watermark or drops late data. Each job converges to
the same result as its batch equivalent, regardless of arrival order, batching or restarts.
"""
