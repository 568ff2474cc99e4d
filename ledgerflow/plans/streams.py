"""Streaming jobs over the recorded tables.

Each job copies a recorded table into the folder its stream watches (a folder topic, or
Parquet segments), runs the streaming query to the end of its input with an
``availableNow`` trigger, and returns what the query wrote. All folders live under the
shared checkpoint root, one fresh folder per run.
"""

from __future__ import annotations

import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.messages import decode_messages
from ledgerflow.operators.totals import final_totals
from ledgerflow.plans.legacy import legacy_latest_totals
from ledgerflow.plans.lines import publish_transactions
from ledgerflow.schema import AMOUNT, ARCHIVE, BATCH, KEY, POS, TOPIC_RECORD, TRANSACTION_TOPIC
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.topics import Topic, replay_records, subscribe
from ledgerflow.streaming.archive import start_time_batched_report
from ledgerflow.streaming.consumer import start_totals_stream
from ledgerflow.streaming.progress import batch_durations
from ledgerflow.streaming.store import ReportStore, has_children

# Files the recorded topic is split into, cut by arrival time; with one file per trigger
# each becomes one consumer batch. Large topics take more, of about so many rows each.
TOPIC_SEGMENTS = 8
SEGMENT_ROWS = 2_000_000
LATENCY_BATCHES = 12

LOG_SCHEMA = T.StructType([T.StructField(BATCH, T.LongType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()), T.StructField("line", T.StringType())])

# The log also names each line's distributor, for counting.
LOG_TABLE = T.StructType([*LOG_SCHEMA.fields, T.StructField(KEY, T.StringType())])


def _segments(rows: DataFrame, least: int = TOPIC_SEGMENTS) -> int:
    return max(least, -(-rows.count() // SEGMENT_ROWS))


def _topic_folder(spark: SparkSession, folder: str, work: str, segments: int = TOPIC_SEGMENTS) -> Topic:
    records = read_table(spark, folder, "topic_records").where(F.col("topic") == TRANSACTION_TOPIC)
    replay_records(records, f"{work}/topics", _segments(records, segments))
    return Topic(TRANSACTION_TOPIC, f"{work}/topics")


def _start_consumer(spark: SparkSession, topic: Topic, work: str, **kwargs) -> StreamingQuery:
    return start_totals_stream(spark, subscribe(spark, topic, max_files_per_trigger=1),
                               f"{work}/report", f"{work}/checkpoint", log_dir=f"{work}/log", available_now=True,
                               spread_partitions=spark.sparkContext.defaultParallelism, **kwargs)


def _run_consumer(spark: SparkSession, topic: Topic, work: str, **kwargs) -> None:
    _start_consumer(spark, topic, work, **kwargs).awaitTermination()


def _read_log(spark: SparkSession, work: str) -> DataFrame:
    """The transaction log of a consumer run; empty if no batch has run."""
    log = f"{work}/log"
    return spark.read.schema(LOG_TABLE).parquet(log) if has_children(spark, log) else spark.createDataFrame([], LOG_TABLE)


def subscribe_topic(spark: SparkSession, folder: str, topic_name: str = TRANSACTION_TOPIC) -> DataFrame:
    """Read one named topic as a stream of raw keyed messages, landed unchanged."""
    work = new_work_dir(spark, "subscribe_topic")
    records = read_table(spark, folder, "topic_records")
    replay_records(records, f"{work}/topics", _segments(records))
    stream = subscribe(spark, Topic(topic_name, f"{work}/topics"), max_files_per_trigger=1)
    query = (stream.select(*TOPIC_RECORD.fieldNames()).writeStream.format("parquet")
             .option("path", f"{work}/landed").option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(TOPIC_RECORD).parquet(f"{work}/landed")


def stream_distributor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole consumer job: topic stream to a dense report, one batch per trigger."""
    work = new_work_dir(spark, "stream_distributor_totals")
    _run_consumer(spark, _topic_folder(spark, folder, work), work)
    return ReportStore(spark, f"{work}/report").read()


def stream_transaction_log(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer's transaction log, written per batch so a replay never duplicates lines."""
    work = new_work_dir(spark, "stream_transaction_log")
    _run_consumer(spark, _topic_folder(spark, folder, work), work)
    return _read_log(spark, work).select(*LOG_SCHEMA.fieldNames())


class _StopAfter:
    """Recovery drill: raise once, right after batch ``batch_id`` is written and before it
    is committed, as a crash there would."""

    def __init__(self, batch_id: int):
        self.batch_id = batch_id
        self.fired = False

    def __call__(self, batch_id: int) -> None:
        if batch_id == self.batch_id and not self.fired:
            self.fired = True
            raise RuntimeError(f"recovery drill: consumer stopped after writing batch {batch_id}")


def resume_distributor_totals(spark: SparkSession, folder: str, stop_after_batch: int = 2) -> DataFrame:
    """Recovery drill: stop the consumer after a batch is written but not committed, restart
    it with the same checkpoint and report, and return the finished report.

    The restarted query re-runs the uncommitted batch under its own id, which overwrites its
    own snapshot, so the report equals that of an uninterrupted run.
    """
    work = new_work_dir(spark, "resume_distributor_totals")
    topic = _topic_folder(spark, folder, work)
    stop = _StopAfter(stop_after_batch)
    try:
        _run_consumer(spark, topic, work, on_batch_written=stop)
    except StreamingQueryException:
        if not stop.fired:
            raise
    if not stop.fired:
        raise RuntimeError(f"the consumer ended before batch {stop_after_batch}, so no restart was tried")
    _run_consumer(spark, topic, work)
    return ReportStore(spark, f"{work}/report").read()


def continue_totals(spark: SparkSession, opening: DataFrame, topic: Topic, work: str, **kwargs) -> DataFrame:
    """Run the consumer from ``opening`` totals (``distributor_id, total``) to the end of the topic.

    Returns each distributor's opening total, messages and new total. The opening totals are part of the report from its
    first start on, so running this again after a stop neither adds them twice nor loses them.
    """
    _run_consumer(spark, topic, work, opening=opening, **kwargs)
    store = ReportStore(spark, f"{work}/report")
    before = store.opening().select(KEY, F.col("total").alias("opening_total"))
    messages = _read_log(spark, work).select(KEY, F.lit(1).alias("messages"))
    latest = store.latest()
    parts = before.unionByName(messages, allowMissingColumns=True).unionByName(
        (store.opening() if latest is None else latest).select(KEY, "total"), allowMissingColumns=True)
    return parts.groupBy(KEY).agg(F.coalesce(F.sum("opening_total"), F.lit(0.0)).alias("opening_total"),
                                  F.count("messages").alias("messages"), F.sum("total").alias("total"))


def continue_legacy_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Take over from the legacy consumers: their last printed totals, plus everything in the transaction topic."""
    work = new_work_dir(spark, "continue_legacy_totals")
    opening = legacy_latest_totals(spark, folder).groupBy(KEY).agg(F.sum("total").alias("total"))
    return continue_totals(spark, opening, _topic_folder(spark, folder, work), work)


def consumer_batch_latency(spark: SparkSession, folder: str, interval_s: int = 3, batches: int = LATENCY_BATCHES) -> DataFrame:
    """Duration of every micro-batch of the whole consumer job, against the interval it should keep.

    Durations come from the stream's progress reports, numbers of records from the transaction log that each batch wrote:
    reports count a record again whenever the job has to read it again.
    """
    work = new_work_dir(spark, "consumer_batch_latency")
    durations = batch_durations(_start_consumer(spark, _topic_folder(spark, folder, work, batches), work))
    timed = spark.createDataFrame(sorted(durations.items()), f"{BATCH} long, duration_ms long")
    rows = _read_log(spark, work).groupBy(BATCH).agg(F.count("*").alias("input_rows"))
    return timed.join(rows, BATCH, "left").select(
        BATCH, F.coalesce("input_rows", F.lit(0).cast("long")).alias("input_rows"), "duration_ms",
        (F.col(BATCH) > 0).alias("steady"), (F.col("duration_ms") <= interval_s * 1000).alias("on_time"))


def stream_topic_to_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Land decoded topic transactions with arrival and send times in an archive table.

    The file sink commits each batch exactly once through its own log, so a restart neither
    loses nor repeats rows; an undecodable value fails the batch.
    """
    work = new_work_dir(spark, "stream_topic_to_archive")
    messages = subscribe(spark, _topic_folder(spark, folder, work), max_files_per_trigger=1)
    rows = decode_messages(messages.select("key", "value", "partition", "offset", "timestamp")).select(
        "partition", "offset", F.col("timestamp").alias("received_at"),
        F.timestamp_seconds("epoch_s").alias("sent_at"), KEY, POS, AMOUNT)
    query = (rows.writeStream.format("parquet").option("path", f"{work}/archive")
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{work}/archive")


def stream_archive_running_totals(spark: SparkSession, folder: str, width_s: int = 3600,
                                  triggers: int = TOPIC_SEGMENTS) -> DataFrame:
    """The consumer's report over the archive read as a stream, batched by arrival hour.

    The archive is copied into files cut by arrival time and read in ``triggers`` steps, as a live archive grows. A trigger
    rewrites the report's newest block, so a large archive takes more files per trigger, not more triggers. Rows that arrive
    out of order are still placed in their own batch: the report is rewritten from the earliest batch a trigger touched.
    """
    work = new_work_dir(spark, "stream_archive_running_totals")
    archive = read_table(spark, folder, "txn_archive")
    per_trigger = -(-_segments(archive, triggers) // triggers)
    archive.repartitionByRange(per_trigger * triggers, "received_at").write.parquet(f"{work}/input")
    rows = spark.readStream.schema(ARCHIVE).option("maxFilesPerTrigger", per_trigger).parquet(f"{work}/input")
    query = start_time_batched_report(spark, rows, "received_at", width_s, f"{work}/report",
                                      f"{work}/sums", f"{work}/checkpoint")
    query.awaitTermination()
    return ReportStore(spark, f"{work}/report").read()


def stop_between_triggers(query) -> None:
    """Stop a query once no trigger is running, so no micro-batch is cut short however long it takes."""
    while query.isActive and query.status.get("isTriggerActive"):
        time.sleep(0.05)
    query.stop()


def _idle_triggers(query, topic_path: str) -> int:
    """Triggers so far in which the topic source read nothing, after it had read something."""
    seen_input, idle = False, 0
    for progress in query.recentProgress:
        rows = sum(src.get("numInputRows", 0) for src in progress.get("sources", [])
                   if topic_path in src.get("description", ""))
        if rows > 0:
            seen_input, idle = True, 0
        elif seen_input:
            idle += 1
    return idle


def live_heartbeat_totals(spark: SparkSession, folder: str, idle_intervals: int = 3,
                          interval_s: int = 3, max_wait_s: int = 300) -> DataFrame:
    """Live consumer that keeps writing the dense report every interval while the topic is
    idle. Runs until the recorded topic is consumed and ``idle_intervals`` triggers have
    found it idle, then stops and returns the report; fails if that takes over ``max_wait_s``."""
    work = new_work_dir(spark, "live_heartbeat_totals")
    topic = _topic_folder(spark, folder, work, segments=2)
    query = start_totals_stream(spark, subscribe(spark, topic), f"{work}/report", f"{work}/checkpoint",
                                interval=f"{interval_s} seconds", heartbeat=True)
    deadline = time.time() + max_wait_s
    try:
        while query.isActive and _idle_triggers(query, topic.name) < idle_intervals:
            if time.time() > deadline:
                raise TimeoutError(f"the topic was not consumed and idle within {max_wait_s} s")
            time.sleep(interval_s / 2)
        if query.exception() is not None:
            raise query.exception()
    finally:
        stop_between_triggers(query)
    return ReportStore(spark, f"{work}/report").read()


def end_to_end_file_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines through publish, topic and a checkpointed consumer to final totals.

    Good lines are published (bad ones quarantined), the topic is consumed as a stream into
    a landed table, and the landed transactions are summed per distributor, so a lost or
    doubled line shows up as a wrong total or count.
    """
    work = new_work_dir(spark, "end_to_end_file_totals")
    topic = Topic(TRANSACTION_TOPIC, f"{work}/topics")
    publish_transactions(read_table(spark, folder, "txn_lines"), topic, quarantine_path=f"{work}/quarantine")
    messages = subscribe(spark, topic, max_files_per_trigger=4)
    rows = decode_messages(messages.select("key", "value", "partition", "offset", "timestamp"))
    query = (rows.select(KEY, AMOUNT).writeStream.format("parquet").option("path", f"{work}/landed")
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    landed = spark.read.schema(f"{KEY} string, {AMOUNT} double").parquet(f"{work}/landed")
    return final_totals(landed)
