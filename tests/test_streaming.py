"""The streaming consumer against the table form, across restarts."""

import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerflow.operators.messages import encode_messages
from ledgerflow.operators.totals import batch_sums, running_totals
from ledgerflow.session import new_work_dir
from ledgerflow.sources.topics import Topic, publish, read_topic, subscribe
from ledgerflow.streaming.archive import start_time_batched_report
from ledgerflow.streaming.consumer import start_totals_stream
from ledgerflow.streaming.report import advance_report
from ledgerflow.streaming.store import ReportStore

# Per-batch inputs; each becomes one file of the topic, so one trigger.
BATCHES = [[("a", 5.0), ("b", 31.0)], [("a", 1.0), ("a", 3.0)], [("b", 1.0), ("c", 2.5)],
           [("a", -9.0)], [("a", -2.0), ("c", -0.5)]]


def _stage(spark, folder):
    topic = Topic("pos-transactions", folder)
    for i, rows in enumerate(BATCHES):
        df = spark.createDataFrame([(1700000000 + i, d, "pos_1", v) for d, v in rows],
                                   "epoch_s long, distributor_id string, pos_id string, value double")
        publish(encode_messages(df).coalesce(1), topic)
        time.sleep(0.05)
    return topic


def _expected(spark):
    rows = [(i, d, v) for i, batch in enumerate(BATCHES) for d, v in batch]
    table = running_totals(batch_sums(spark.createDataFrame(rows, "batch_id long, distributor_id string, value double")))
    return sorted(tuple(r) for r in table.collect())


def _run(spark, topic, work, checkpoint="checkpoint", **kwargs):
    q = start_totals_stream(spark, subscribe(spark, topic, max_files_per_trigger=1), f"{work}/report",
                            f"{work}/{checkpoint}", log_dir=f"{work}/log", available_now=True, **kwargs)
    q.awaitTermination()


def test_stream_equals_table(spark):
    work = new_work_dir(spark, "stream-test")
    topic = _stage(spark, f"{work}/topics")
    assert read_topic(spark, topic).count() == 9
    _run(spark, topic, work)
    got = sorted(tuple(r) for r in ReportStore(spark, f"{work}/report").read().collect())
    assert got == _expected(spark)
    log = spark.read.parquet(f"{work}/log")
    assert log.count() == 9 and log.select("batch_id").distinct().count() == 5


def test_restart_after_uncommitted_batch(spark):
    work = new_work_dir(spark, "restart-test")
    topic = _stage(spark, f"{work}/topics")
    seen = []

    def crash_once(batch_id):
        seen.append(batch_id)
        if batch_id == 2 and seen.count(2) == 1:
            raise RuntimeError("simulated crash after the snapshot was written")

    with pytest.raises(StreamingQueryException):
        _run(spark, topic, work, on_batch_written=crash_once)
    _run(spark, topic, work, on_batch_written=crash_once)
    assert seen == [0, 1, 2, 2, 3, 4]
    got = sorted(tuple(r) for r in ReportStore(spark, f"{work}/report").read().collect())
    assert got == _expected(spark)
    log = spark.read.parquet(f"{work}/log")
    assert log.count() == 9 and log.select("partition", "offset", "batch_id").distinct().count() == 9
    with pytest.raises(RuntimeError, match="checkpoint"):
        _run(spark, topic, work, checkpoint="fresh-checkpoint")


def test_missing_previous_state_fails(spark):
    store = ReportStore(spark, new_work_dir(spark, "missing-test"))
    sums = spark.createDataFrame([(3, "a", 1.0)], "batch_id long, distributor_id string, batch_sum double")
    with pytest.raises(RuntimeError, match="missing"):
        advance_report(store, 3, sums, 3, 3)


def test_time_batched_stream_any_order(spark):
    work = new_work_dir(spark, "archive-stream-test")
    rows = [(1700000000 + (i * 7919) % 36000, f"k{i % 4}", "p", float(i % 13) - 2.0) for i in range(400)]
    df = (spark.createDataFrame(rows, "s long, distributor_id string, pos_id string, value double")
          .select(F.timestamp_seconds("s").alias("received_at"), F.timestamp_seconds("s").alias("sent_at"),
                  "distributor_id", "pos_id", "value"))
    df.repartition(6).write.parquet(f"{work}/input")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/input")
    q = start_time_batched_report(spark, stream, "received_at", 600, f"{work}/report", f"{work}/sums",
                                  f"{work}/checkpoint", block_size=4)
    q.awaitTermination()
    got = sorted((r.batch_id, r.distributor_id, round(r.total, 6), round(r.delta_pct, 6))
                 for r in ReportStore(spark, f"{work}/report").read().collect())
    table = running_totals(batch_sums(df.withColumn("batch_id", F.floor(F.unix_seconds("received_at") / 600).cast("long"))))
    want = sorted((r.batch_id, r.distributor_id, round(r.total, 6), round(r.delta_pct, 6)) for r in table.collect())
    assert got == want


def test_time_batched_stream_with_idle_gap_across_blocks(spark):
    work = new_work_dir(spark, "archive-gap-test")
    # Two bursts far apart, one file each: the second starts several blocks after the first.
    rows = [(1700000000 + s, "k", "p", 1.0) for s in (0, 60, 7200)] + [(1700000000 + 86400 + s, "k", "p", 2.0)
                                                                        for s in (0, 30)]
    df = (spark.createDataFrame(rows, "s long, distributor_id string, pos_id string, value double")
          .select(F.timestamp_seconds("s").alias("received_at"), F.timestamp_seconds("s").alias("sent_at"),
                  "distributor_id", "pos_id", "value"))
    df.repartitionByRange(2, "received_at").write.parquet(f"{work}/input")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/input")
    q = start_time_batched_report(spark, stream, "received_at", 600, f"{work}/report", f"{work}/sums",
                                  f"{work}/checkpoint", block_size=8)
    q.awaitTermination()
    got = sorted(tuple(r) for r in ReportStore(spark, f"{work}/report").read().collect())
    table = running_totals(batch_sums(df.withColumn("batch_id", F.floor(F.unix_seconds("received_at") / 600).cast("long"))))
    assert got == sorted(tuple(r) for r in table.collect())
