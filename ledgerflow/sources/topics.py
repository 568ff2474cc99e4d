"""Topics: a Kafka broker when the connector is installed, or a folder standing in for one.

A folder topic holds the same columns a broker returns (``key, value, topic, partition,
offset, timestamp, timestamp_type``, plus optional ``headers``), as Parquet files under
``<folder>/topic=<name>/``. Appending files publishes messages; a file stream over the
topic's folder subscribes to them, and the streaming checkpoint records which files were
consumed, as a broker consumer records offsets.

In a folder topic, ``partition`` is the writing task and ``offset`` its row position, so a
message is identified by (partition, offset) within one append. Spark's file commit keeps
only one attempt of each task, so a retried task never duplicates messages. A publish with a
``segment`` name is exactly-once across job retries too, on storage without atomic folder renames as well:

1. the messages are written to a hidden staging folder;
2. the record ``_segments/<name>.json`` lists their files, which decides that the segment is published;
3. the files are moved to ``segment=<name>`` one by one, and ``_segments/<name>.done`` ends the publish.

A publish that stopped before step 2 starts again; one that stopped later goes on moving the listed files. Tables read from
the topic hold all messages of a segment or none. A stream takes each file once, as soon as it has been moved.
Kafka's sink is at-least-once instead: a retried task can send a message twice.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schema import TOPIC_RECORD
from ledgerflow.streaming.store import child_names, path_exists, read_small_file, rename, write_small_file

HEADERS = T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                    T.StructField("value", T.BinaryType())]))

FOLDER_RECORD = T.StructType([f for f in TOPIC_RECORD.fields if f.name != "topic"]
                             + [T.StructField("headers", HEADERS)])

# Caller options override these defaults one by one.
KAFKA_PRODUCER_DEFAULTS = {"kafka.bootstrap.servers": "localhost:9092", "kafka.acks": "all"}
KAFKA_CONSUMER_DEFAULTS = {"kafka.bootstrap.servers": "localhost:9092", "startingOffsets": "latest", "includeHeaders": "true"}

# File streams ignore files much older than the newest one. A topic must take every file, whatever its date.
ANY_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Topic:
    """A named topic, either on a broker (``folder`` None) or in a folder."""

    name: str
    folder: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.folder.rstrip('/')}/topic={self.name}"


def publish(messages: DataFrame, topic: Topic, segment: str | None = None,
            on_file_moved: Callable[[str, int], None] | None = None, placed: bool = False) -> None:
    """Append ``key, value`` (and ``headers`` if present) messages to the topic.

    With ``placed`` (folder topics only) the messages bring their own ``partition`` and ``offset``.

    With ``segment`` (folder topics only) the messages are published as one named segment,
    at most once: a segment that already exists is not written again. ``on_file_moved`` is called after each of its files has
    been moved, with the segment's name and the number of files left, for recovery drills.
    """
    cols = ["key", "value"] + (["headers"] if "headers" in messages.columns else [])
    if topic.folder is None:
        (messages.select(*cols).write.format("kafka")
         .options(**{**KAFKA_PRODUCER_DEFAULTS, **topic.options}).option("topic", topic.name).save())
        return
    place = ["partition", "offset"] if placed else [
        F.spark_partition_id().alias("partition"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("offset")]
    stamped = messages.select(
        *cols, *place,
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestamp_type"))
    if "headers" not in cols:
        stamped = stamped.withColumn("headers", F.lit(None).cast(HEADERS))
    out = stamped.select(*FOLDER_RECORD.fieldNames())
    if segment is None:
        out.write.mode("append").parquet(topic.path)
        return
    if not re.fullmatch(r"[\w.-]+", segment, re.ASCII):
        raise ValueError("a segment's name may hold letters, digits, '_', '-' and '.' only")
    spark, record = messages.sparkSession, f"{topic.path}/_segments/{segment}"
    if path_exists(spark, f"{record}.done"):
        return
    if not path_exists(spark, f"{record}.json"):
        staging = f"{topic.path}/_staging-{segment}-{uuid.uuid4().hex[:8]}"
        out.write.parquet(staging)
        files = [name for name in child_names(spark, staging) if name.endswith(".parquet")]
        write_small_file(spark, f"{record}.json", json.dumps({"folder": staging, "files": files}))
    listed = json.loads(read_small_file(spark, f"{record}.json"))
    moved = set(child_names(spark, f"{topic.path}/segment={segment}"))
    left = [name for name in listed["files"] if name not in moved]
    for i, name in enumerate(left, 1):
        rename(spark, f"{listed['folder']}/{name}", f"{topic.path}/segment={segment}/{name}")
        if on_file_moved is not None:
            on_file_moved(segment, len(left) - i)
    write_small_file(spark, f"{record}.done", "")


def _unfinished_segments(spark: SparkSession, topic: Topic) -> list[str]:
    """Segments whose files are still being moved."""
    names = set(child_names(spark, f"{topic.path}/_segments"))
    return [n.removesuffix(".json") for n in names if n.endswith(".json") and f"{n.removesuffix('.json')}.done" not in names]


def replay_records(records: DataFrame, folder: str, segments: int = 1) -> None:
    """Copy recorded broker messages (``TOPIC_RECORD`` columns) into folder topics unchanged.

    The rows are written in ``segments`` files per topic, cut by arrival time, so that a
    stream over the folder can take them in arrival order a few files at a time.
    """
    cols = [c for c in FOLDER_RECORD.fieldNames() if c != "headers"]
    out = records.select("topic", *cols).withColumn("headers", F.lit(None).cast(HEADERS))
    (out.repartitionByRange(segments, "timestamp", "partition", "offset")
     .write.mode("append").partitionBy("topic").parquet(folder))


def broker_records(messages: DataFrame) -> DataFrame:
    """Messages as Spark's Kafka source names them, in the columns that a folder topic has."""
    return messages.select("key", "value", "partition", "offset", "timestamp", F.col("timestampType").alias("timestamp_type"),
                           "headers", "topic")


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything published to the topic so far, as a table."""
    if topic.folder is None:
        return broker_records(spark.read.format("kafka").options(**{**KAFKA_CONSUMER_DEFAULTS, **topic.options})
                              .option("subscribe", topic.name).option("startingOffsets", "earliest").load())
    records = spark.read.schema(FOLDER_RECORD).option("recursiveFileLookup", "true").parquet(topic.path)
    for segment in _unfinished_segments(spark, topic):
        records = records.where(~F.contains(F.col("_metadata.file_path"), F.lit(f"/segment={segment}/")))
    return records.withColumn("topic", F.lit(topic.name))


def subscribe(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of raw messages.

    A broker subscription starts at the latest offset on its first start (existing messages
    are skipped); a folder topic is read from its first file.
    """
    if topic.folder is None:
        return broker_records(spark.readStream.format("kafka").options(**{**KAFKA_CONSUMER_DEFAULTS, **topic.options})
                              .option("subscribe", topic.name).load())
    reader = spark.readStream.schema(FOLDER_RECORD).option("recursiveFileLookup", "true").option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic.path).withColumn("topic", F.lit(topic.name))
