"""Sinks.  Each is a callable ``(df, batch_id)`` for ``foreachBatch``; writes
are keyed by ``batch_id`` so that a replayed batch replaces its own output."""
from tributary.sinks.keyed import KeyedStore, upsert_sink

__all__ = [
    "KeyedStore",
    "upsert_sink",
]
