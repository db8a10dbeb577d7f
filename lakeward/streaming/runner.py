"""Running streaming queries to completion for finite deliveries."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; its failure fails the job."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
    return query
