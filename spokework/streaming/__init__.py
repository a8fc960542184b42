"""Structured Streaming jobs that incrementally update tables as files and trips arrive.

Trips can arrive months late, so no job uses a watermark or drops late data. Final results are
independent of arrival order, batch boundaries and restarts.
"""
