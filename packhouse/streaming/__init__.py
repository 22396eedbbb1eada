"""Structured Streaming jobs that update stored tables as submissions and exports arrive.

Each job returns a `DataStreamWriter`, so the caller chooses the trigger. No job uses a watermark, so
late orders are never dropped. Each job keeps its checkpoint in its output folder and all writes are
idempotent, so a restart neither loses nor double-counts data. Forms loaded from a folder are reloaded
for every micro-batch, and responses stay pending until their round is available.
"""
