"""Structured Streaming jobs over the landing tables.

Each job reads a landing table as a file stream, checkpoints its progress and
state in the run folder, and writes through ``foreachBatch`` sinks that are
idempotent per batch id (a replayed batch rewrites, never appends twice).
Runs use ``availableNow`` triggers: every file present is processed, then the
query stops, so a scheduled run and a continuous run produce the same tables.
"""
