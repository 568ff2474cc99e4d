"""The consumer: a topic stream to a dense, restartable report of running totals.

Every trigger is one batch (``batch_id`` = the micro-batch id, counting from 0), as in a
consumer with a fixed batch interval: a record belongs to whichever batch reads it, so
nothing is ever late. In each batch the job

1. decodes the messages, failing the batch on an undecodable value;
2. writes the batch's transaction log lines to ``<log>/batch_id=N`` (overwritten on replay);
3. sums the amounts per distributor and folds them into snapshot N-1, giving snapshot N with
   every distributor seen so far, idle ones included, written to ``<report>/batch_id=N``.

Offsets live in the streaming checkpoint; totals live in the report. A restart with the same
checkpoint re-runs an uncommitted batch under its own id, which overwrites its own folders.
A fresh checkpoint over an existing report is refused, and a missing previous snapshot
fails the batch rather than silently restarting the totals from zero.

With ``heartbeat`` the stream is unioned with a rate source, so a trigger fires every
interval even while the topic is idle and the report keeps a snapshot per interval.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.text import transaction_log_line
from ledgerflow.operators.messages import decode_messages
from ledgerflow.schema import AMOUNT, BATCH, KEY, POS
from ledgerflow.streaming.report import advance_report
from ledgerflow.streaming.store import ReportStore, has_children

_MESSAGE_COLUMNS = ("key", "value", "partition", "offset", "timestamp")


def with_heartbeat(spark: SparkSession, decoded: DataFrame, rows_per_second: int = 1) -> DataFrame:
    """Union decoded transactions with a rate stream of ``_tick = true`` rows.

    The ticks are shaped like decoded rows, so the decoding stays on the message branch
    only and is never planned over the rate source's constant columns.
    """
    ticks = (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
             .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in decoded.schema.fields],
                     F.lit(True).alias("_tick")))
    return decoded.withColumn("_tick", F.lit(False)).unionByName(ticks)


def check_checkpoint(spark: SparkSession, store: ReportStore, checkpoint: str) -> None:
    """Refuse a fresh checkpoint over a report that already holds batches."""
    if store.is_started() and not has_children(spark, f"{checkpoint}/offsets"):
        raise RuntimeError(f"report {store.root} already holds batches but checkpoint {checkpoint} is new; "
                           "restart with the checkpoint that wrote it, or use a new report folder")


def start_totals_stream(
        spark: SparkSession,
        messages: DataFrame,
        report_dir: str,
        checkpoint_dir: str,
        log_dir: str | None = None,
        interval: str | None = "3 seconds",
        available_now: bool = False,
        heartbeat: bool = False,
        on_batch_written: Callable[[int], None] | None = None,
        query_name: str | None = None,
        spread_partitions: int | None = None,
        opening: DataFrame | None = None,
        max_folders: int = 20) -> StreamingQuery:
    """Start the consumer over a stream of raw messages (``key, value, partition, offset,
    timestamp``) and return the running query.

    ``on_batch_written(batch_id)`` is called after a batch's log and snapshot are written
    and before the batch is committed, for monitoring and recovery drills.
    ``spread_partitions`` spreads each batch's messages round-robin before decoding, for
    sources that hand a batch to few tasks (a folder topic read a file at a time); a Kafka
    source splits its batches itself with its ``minPartitions`` option.
    ``opening`` (``distributor_id, total``) are totals to go on from, such as those of an earlier
    system. They are stored with the report on the first start and never added again.
    Report folders of finished batches are merged once there are more than ``max_folders``.
    """
    store = ReportStore(spark, report_dir)
    check_checkpoint(spark, store, checkpoint_dir)
    if opening is not None:
        store.open_with(opening)
    raw = messages.select(*_MESSAGE_COLUMNS)
    if spread_partitions:
        raw = raw.repartition(spread_partitions)
    decoded = decode_messages(raw)
    if heartbeat:
        decoded = with_heartbeat(spark, decoded)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if heartbeat:
            batch = batch.where(~F.col("_tick")).drop("_tick")
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if log_dir is not None:
                lines = rows.select("partition", "offset", KEY,
                                    transaction_log_line(F.col("epoch_s"), F.col(KEY), F.col(POS), F.col(AMOUNT)).alias("line"))
                lines.write.mode("overwrite").parquet(f"{log_dir.rstrip('/')}/{BATCH}={batch_id}")
            amounts = rows.select(F.lit(batch_id).cast("long").alias(BATCH), KEY, F.col(AMOUNT).alias("batch_sum"))
            advance_report(store, batch_id, amounts, batch_id, batch_id)
        finally:
            rows.unpersist()
        if batch_id % (max_folders // 2) == 0:
            store.blocks.merge(max_folders // 2, upto=batch_id - 1)
        if on_batch_written is not None:
            on_batch_written(batch_id)

    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
