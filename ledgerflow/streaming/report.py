"""Advancing the dense report by one micro-batch.

The report is the consumer's state: batch N's snapshot is batch N-1's snapshot plus the
sums of the rows read since. Totals are a left fold of batch sums in batch order, as in the
table form, so a stream and a table given the same batches give the same doubles. A single
batch takes one aggregate; a longer stretch is done by ``running_totals``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.totals import next_snapshot, running_totals
from ledgerflow.schema import BATCH, KEY, REPORT
from ledgerflow.streaming.store import ReportStore


def advance_report(store: ReportStore, epoch: int, sums: DataFrame, first: int, last: int) -> None:
    """Recompute report batches ``first..last`` and record the bounds after ``epoch``.

    ``first`` must be the first batch of its block. ``sums`` holds every (batch, key,
    batch_sum) of batches ``first..last`` seen so far, in one row or in parts. The snapshot of batch ``first - 1``
    seeds the totals; it lies in an earlier block, which is never written here, so running
    the same epoch again gives the same folders. The first batch is seeded by the report's opening totals, if it has any.
    """
    spark = store.spark
    if first != store.block_start(first):
        raise ValueError("a report rewrite must start at a block boundary")
    lo, hi = store.bounds(epoch - 1) if epoch > 0 else (None, None)
    opening = store.opening() if lo is None else None
    if lo is not None and first - 1 >= lo:
        seed = store.snapshot(first - 1)
    else:
        seed = spark.createDataFrame([], REPORT) if opening is None else opening
    if first == last:
        store.write_batch(next_snapshot(seed, sums, last), last)
    else:
        merged = sums.groupBy(BATCH, KEY).agg(F.sum("batch_sum").alias("batch_sum"))
        before = seed.select(BATCH, KEY, F.col("total").alias("batch_sum"))
        report = running_totals(before.unionByName(merged), end=F.lit(last).cast("long"))
        store.write(report.where(F.col(BATCH) >= first))
    new_lo = first if lo is None else min(lo, first)
    new_hi = last if hi is None else max(hi, last)
    has_rows = lo is not None or opening is not None or not sums.isEmpty()
    store.save_bounds(epoch, new_lo if has_rows else None, new_hi if has_rows else None)
