"""Structured Streaming versions of the cleaning and monthly jobs.

Each stream keeps its progress and state in a checkpoint folder, so a
restarted query continues where it stopped.  Results go to sinks that are
idempotent per micro-batch: a replayed batch rewrites its own output instead
of appending it twice.
"""
