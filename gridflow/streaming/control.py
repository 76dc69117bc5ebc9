"""Running and stopping streaming queries."""

from __future__ import annotations

import time

from pyspark.sql.streaming import StreamingQuery


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        if not query.awaitTermination(timeout_s):
            raise TimeoutError(f"the stream had not caught up after {timeout_s} s")
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def stop_after_batches(query: StreamingQuery, batches: int = 1, poll_s: float = 0.02, timeout_s: float = 600) -> int:
    """Stop a running query once at least ``batches`` micro-batches have
    committed (or it ended). Returns the number of committed batches seen; none
    within ``timeout_s`` is an error."""
    deadline = time.monotonic() + timeout_s
    committed = lambda: len([p for p in query.recentProgress if p.get("numInputRows", 0) > 0])
    while query.isActive and committed() < batches:
        if time.monotonic() > deadline:
            query.stop()
            raise TimeoutError(f"{committed()} of {batches} batches had committed after {timeout_s} s")
        time.sleep(poll_s)
    query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return committed()
