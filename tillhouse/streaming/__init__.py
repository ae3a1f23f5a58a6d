"""Structured Streaming jobs that update tables incrementally.

Each ``start_*`` function takes a streaming input and a target table, stores its checkpoint in the
target's folder and returns the running query. With ``every=None`` it processes all available data
and stops; with a trigger interval such as ``"5 minutes"`` it keeps running.

Spark can replay the last batch after a restart, so all batch writes are idempotent: rerunning a
fully or partially written batch produces the same tables.
"""
