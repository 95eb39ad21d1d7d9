"""Structured Streaming jobs that incrementally update stored tables.

Data can arrive arbitrarily late, so no job uses a watermark to drop rows. Every write is keyed by
batch ID, which makes replays after a restart idempotent.
"""
