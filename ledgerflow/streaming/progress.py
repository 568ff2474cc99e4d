"""What a running stream reports about its micro-batches."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def batch_durations(query: StreamingQuery, poll_s: float = 2.0) -> dict[int, int]:
    """Wait until the query ends and return the duration of each of its micro-batches in milliseconds.

    A query remembers its last 100 reports only, so they are collected while it runs. Triggers that found nothing to do
    report the number of a batch that has not run yet; they are left out. Fails if the query does.
    """
    durations: dict[int, int] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(poll_s)
        for report in query.recentProgress:
            if "addBatch" in report["durationMs"]:
                durations[report["batchId"]] = report["durationMs"]["triggerExecution"]
    return durations
