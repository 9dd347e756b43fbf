"""Structured Streaming versions of the incremental loads.

Saved pages and their rows arrive as file streams in any batching.  Each
micro-batch is handled by ``foreachBatch``: it merges the batch into state
tables kept as versioned Parquet snapshots in the shared checkpoint folder,
and records a commit.  Large state (facts, monthly statuses, runs) is split
by month or by plant bucket and a batch rewrites only the parts it touches.
A batch that is re-run after a failure overwrites its own version, so a
restart from the stream checkpoint loses or doubles nothing.
"""
