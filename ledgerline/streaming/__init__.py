"""Incremental loads: file-arrival streams and idempotent quarter reloads.

Streams use Structured Streaming's file source, whose checkpoint records the
files already taken, and a ``foreachBatch`` sink whose writes are idempotent
per micro-batch (dynamic partition overwrite on a per-file partition), so a
restart after a crash neither repeats nor skips input.
"""
