"""Merging of report folders, opening totals and the backup of raw records."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerflow.operators.messages import encode_messages
from ledgerflow.plans.streams import continue_totals
from ledgerflow.schema import TOPIC_RECORD
from ledgerflow.session import new_work_dir
from ledgerflow.sources.topics import Topic, publish
from ledgerflow.streaming.backup import read_topic_backup, start_topic_backup
from ledgerflow.streaming.store import NumberedFolders, ReportStore, first_to_merge

ROW = "n long, text string"


def test_number_of_folders_stays_bounded():
    sizes, written = [], 0
    for _ in range(20_000):
        sizes.append(1)
        start = first_to_merge(sizes, 10)
        if start is not None:
            written += sum(sizes[start:])
            sizes[start:] = [sum(sizes[start:])]
        assert len(sizes) <= 10
    assert sum(sizes) == 20_000 and written < 20_000 * 12


def test_merging_loses_and_repeats_nothing(spark):
    folders = NumberedFolders(spark, new_work_dir(spark, "merge-test"), "part", ROW)

    def add(n):
        spark.createDataFrame([(n, f"row {n}")], ROW).write.parquet(folders.path(n))
        folders.written.add(folders.path(n))

    def rows(reader=folders):
        return sorted(r.n for r in reader.read().collect())

    for n in range(8):
        add(n)

    def fail(df):
        return df.where(F.when(F.col("n") == 5, F.raise_error(F.lit("stopped"))).otherwise(True))

    with pytest.raises(Exception, match="stopped"):
        folders.merge(4, upto=6, combine=fail)
    assert rows() == list(range(8)) and len(folders.live()) == 8
    # A folder that was cut short looks like this.
    spark.createDataFrame([(0, "half")], ROW).write.parquet(f"{folders.root}/part=0-6-cut")
    fs = spark._jvm.org.apache.hadoop.fs.Path(folders.root).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(spark._jvm.org.apache.hadoop.fs.Path(f"{folders.root}/part=0-6-cut/_SUCCESS"), False)
    assert rows() == list(range(8))
    folders.merge(4, upto=6)
    assert rows() == list(range(8)) and len(folders.live()) <= 4 and not folders.replaced()
    # After a restart, old folders are no longer this process's own: they are skipped, not deleted.
    later = NumberedFolders(spark, folders.root, "part", ROW)
    for n in range(8, 14):
        add(n)
    later.merge(4, upto=13)
    assert rows(later) == list(range(14)) and len(later.live()) <= 4 and later.replaced()


def _publish(spark, topic, amounts):
    df = spark.createDataFrame([(1, d, "p", v) for d, v in amounts], "epoch_s long, distributor_id string, pos_id string, value double")
    publish(encode_messages(df).coalesce(1), topic)


def test_opening_totals_survive_restarts(spark):
    work = new_work_dir(spark, "opening-test")
    topic = Topic("pos-transactions", f"{work}/topics")
    opening = spark.createDataFrame([("a", 10.0), ("idle", -2.5), ("nan", float("nan"))], "distributor_id string, total double")
    for amounts in ([("a", 1.0), ("new", 4.0)], [("a", 2.0)], [("", 0.5), ("a", 4.0), ("nan", 1.0)]):
        _publish(spark, topic, amounts)

    def crash(batch_id):
        if batch_id == crash.at:
            crash.at = None
            raise RuntimeError("stopped before the commit")

    for crash.at in (0, 1):
        with pytest.raises(StreamingQueryException):
            continue_totals(spark, opening, topic, work, on_batch_written=crash)
    want = [("", 0.0, 1, "0.5"), ("a", 10.0, 3, "17.0"), ("idle", -2.5, 0, "-2.5"), ("new", 0.0, 1, "4.0")]
    for _ in range(2):
        found = [(r.distributor_id, r.opening_total, r.messages, str(r.total)) for r in continue_totals(spark, opening, topic, work).collect()]
        assert sorted(f for f in found if f[0] != "nan") == want
        assert [(f[2], f[3]) for f in found if f[0] == "nan"] == [(1, "nan")]
    first = ReportStore(spark, f"{work}/report").read().where("batch_id = 0 AND distributor_id = 'a'").first()
    assert (first.total, first.delta_pct) == (11.0, 100 / 11)


def test_backup_keeps_every_record_across_a_stop(spark):
    work = new_work_dir(spark, "backup-test")
    columns = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, " \
              "headers array<struct<key: string, value: binary>>"
    # Made-up records: no key, no value, bytes that nobody can decode, and the same message twice.
    parts = [[(None, b"\xff", "a", 0, 0, None, 1, None), (b"k", None, "b", 0, 0, None, 0, [("sent", b"k"), ("sent", None)])],
             [(b"k", b"v", "a", 0, 1, None, 1, []), (b"k", b"v", "a", 0, 2, None, 1, [])]]
    for part in parts:
        records = spark.createDataFrame(part, columns).withColumn("timestamp", F.timestamp_micros(F.lit(1_700_000_000_123_000)))
        records.coalesce(1).write.mode("append").parquet(f"{work}/in")
        for _ in range(2):
            stream = spark.readStream.schema(records.schema).parquet(f"{work}/in")
            start_topic_backup(stream, f"{work}/out", f"{work}/checkpoint", available_now=True).awaitTermination()
    landed = read_topic_backup(spark, f"{work}/out")
    assert set(TOPIC_RECORD.fieldNames()) < set(landed.columns)
    found = {(r.topic, r.partition, r.offset): (r.key, r.value, r.timestamp_type, r.headers) for r in landed.collect()}
    assert landed.count() == 4 and found == {(r[2], r[3], r[4]): (r[0], r[1], r[6], r[7]) for part in parts for r in part}
