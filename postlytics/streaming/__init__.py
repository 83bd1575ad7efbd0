"""Structured Streaming jobs: windowed stores, leaderboards and running counts.

Every job reads its source as a stream with a fixed schema, keeps a
checkpoint so that a restart resumes without losing or repeating input, and
writes through ``foreachBatch`` into versioned stores whose writes are
idempotent per batch id.
"""
