"""Structured Streaming jobs for checkout messages and order changes.

Each job stores its checkpoint and tables in one output directory. Writes are idempotent per batch
ID, so replaying a micro-batch after a restart neither loses nor duplicates rows.
"""
