"""Structured Streaming jobs that keep stored tables up to date from the archive's feeds.

Each ``track_*`` function takes streaming DataFrames from any source and returns a ``StreamingJob``.
Each ``stream_*`` job backfills one of them from a stored table. Rows can arrive months late and
none may be dropped, so no watermarks are set. Sinks are idempotent per batch id, which makes it
safe to restart at any point.
"""
