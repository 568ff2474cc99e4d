"""Topics in folders and table reading."""

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.topics import FOLDER_RECORD, Topic, broker_records, publish, read_topic, subscribe
from ledgerflow.streaming.store import child_names


def _messages(spark, n):
    return spark.range(n).select(F.lit(None).cast("binary").alias("key"),
                                 F.encode(F.col("id").cast("string"), "UTF-8").alias("value"))


def test_segment_is_published_once(spark):
    topic = Topic("t", new_work_dir(spark, "segments"))
    publish(_messages(spark, 5), topic, segment="s1")
    publish(_messages(spark, 5), topic, segment="s1")
    publish(_messages(spark, 3), topic, segment="s2")
    publish(_messages(spark, 2), topic)
    got = read_topic(spark, topic)
    assert got.count() == 10
    assert got.where(F.col("topic") == "t").count() == 10


def test_half_moved_segment_is_invisible_until_it_is_finished(spark):
    topic = Topic("t", new_work_dir(spark, "half-segment"))
    publish(_messages(spark, 5), topic, segment="before")

    def stop(segment, files_left):
        if files_left == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        publish(_messages(spark, 40).repartition(4), topic, segment="s", on_file_moved=stop)
    assert len(child_names(spark, f"{topic.path}/segment=s")) == 2
    assert read_topic(spark, topic).count() == 5
    # The second publish must go on with the first one's files, whatever it is given.
    publish(_messages(spark, 7), topic, segment="s")
    assert read_topic(spark, topic).count() == 45
    with pytest.raises(ValueError, match="name"):
        publish(_messages(spark, 1), topic, segment="a/b")


def test_segment_that_failed_while_it_was_written_starts_again(spark):
    topic = Topic("t", new_work_dir(spark, "failed-segment"))
    broken = _messages(spark, 40).repartition(4).withColumn("value", F.when(F.rand() >= 0, F.raise_error(F.lit("stopped")).cast("binary")))
    with pytest.raises(Exception, match="stopped"):
        publish(broken, topic, segment="s")
    publish(_messages(spark, 7), topic, segment="s")
    assert read_topic(spark, topic).count() == 7


def test_old_dated_files_are_read(spark, tmp_path):
    """A file much older than the newest one is still part of the topic's stream."""
    topic = Topic("t", str(tmp_path / "topics"))
    publish(_messages(spark, 5), topic)

    def consume():
        stream = subscribe(spark, topic).select("value")
        query = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
                 .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
        query.awaitTermination()
        return spark.read.parquet(str(tmp_path / "out")).count()

    assert consume() == 5
    before = set(glob.glob(f"{topic.path}/*.parquet"))
    publish(_messages(spark, 3), topic)
    month_ago = time.time() - 30 * 86400
    for path in set(glob.glob(f"{topic.path}/*.parquet")) - before:
        os.utime(path, (month_ago, month_ago))
    assert consume() == 8


def test_broker_records_have_the_columns_of_a_folder_topic(spark):
    """Columns as Spark's Kafka source names them; no broker is needed."""
    kafka = spark.sql("""SELECT CAST('k' AS BINARY) AS key, CAST('v' AS BINARY) AS value, 't' AS topic, 0 AS partition, 5L AS offset,
                         current_timestamp() AS timestamp, 1 AS timestampType,
                         array(struct('file_path' AS key, CAST('a.csv' AS BINARY) AS value)) AS headers""")
    assert set(broker_records(kafka).columns) == {*FOLDER_RECORD.fieldNames(), "topic"}
    assert broker_records(kafka).first().timestamp_type == 1


def test_tables_are_shuffled_only_on_request(spark, tmp_path):
    spark.range(100).coalesce(1).write.parquet(str(tmp_path / "t.parquet"))
    assert read_table(spark, str(tmp_path), "t").rdd.getNumPartitions() == 1
    assert read_table(spark, str(tmp_path), "t", partitions=3).rdd.getNumPartitions() == 3
