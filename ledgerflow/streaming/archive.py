"""The report over a stream whose batches are cut by a time column, not by trigger.

Rows may arrive in any grouping and order, so a micro-batch can add to batches the report
already holds. Each micro-batch writes its per-(batch, key) sums to
``<sums>/block=K/epoch=N`` (overwritten on replay, merged when there are many), then recomputes the report from the
start of the earliest block it touched through the last batch of the input, seeded by the
unchanged snapshot just before. In-order input rewrites only the newest block; a row that is
late by k batches rewrites about k snapshots, since all of them change. After all input, the
report is exactly the table form over the same rows.

Blocks of ``block_size`` batches keep the number of folders a micro-batch writes small;
only the blocks in the rewritten range are read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.batching import tumbling_batches
from ledgerflow.schema import AMOUNT, BATCH, KEY
from ledgerflow.streaming.consumer import check_checkpoint
from ledgerflow.streaming.report import advance_report
from ledgerflow.streaming.store import NumberedFolders, ReportStore

_SUMS_SCHEMA = f"{KEY} string, batch_sum double, {BATCH} long"

# Folders of sums that a block may have before those of earlier micro-batches are merged.
MAX_SUMS = 16


def start_time_batched_report(
        spark: SparkSession,
        rows: DataFrame,
        time_col: str,
        width_s: int,
        report_dir: str,
        sums_dir: str,
        checkpoint_dir: str,
        available_now: bool = True,
        interval: str = "3 seconds",
        block_size: int = 256) -> StreamingQuery:
    """Keep the dense report of a transaction stream batched by ``time_col``."""
    store = ReportStore(spark, report_dir, block_size)
    check_checkpoint(spark, store, checkpoint_dir)
    batched = tumbling_batches(rows.select(time_col, KEY, AMOUNT), time_col, width_s)
    sums_root = sums_dir.rstrip("/")
    folders: dict[int, NumberedFolders] = {}

    def write_batch(batch: DataFrame, epoch: int) -> None:
        partial = (batch.groupBy(BATCH, KEY).agg(F.sum(AMOUNT).alias("batch_sum"))
                   .withColumn("block", F.floor(F.col(BATCH) / block_size).cast("long"))
                   .withColumn("epoch", F.lit(epoch).cast("long"))
                   .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            (partial.hint("rebalance", "block").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("block", "epoch").parquet(sums_root))
            span = partial.agg(F.min(BATCH).alias("lo"), F.max(BATCH).alias("hi")).first()
        finally:
            partial.unpersist()
        lo, hi = store.bounds(epoch - 1) if epoch > 0 else (None, None)
        if span.lo is None:
            store.save_bounds(epoch, lo, hi)
            return
        # Batches after the report's last one are new (idle ones included), so the rewrite
        # starts no later than the batch after it.
        first = store.block_start(span.lo if hi is None else min(span.lo, hi + 1))
        last = span.hi if hi is None else max(hi, span.hi)
        paths = []
        for k in range(store.block_of(first), store.block_of(last) + 1):
            sums = folders.setdefault(k, NumberedFolders(spark, f"{sums_root}/block={k}", "epoch", _SUMS_SCHEMA))
            sums.written.add(sums.path(epoch))
            sums.merge(MAX_SUMS, upto=epoch - 1, combine=lambda rows: rows.groupBy(BATCH, KEY).agg(F.sum("batch_sum").alias("batch_sum")))
            paths += [f.path for f in sums.live()]
        advance_report(store, epoch, spark.read.schema(_SUMS_SCHEMA).parquet(*paths), first, last)

    writer = (batched.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
