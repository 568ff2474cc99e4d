"""Keeping raw broker records for longer than the broker does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources.topics import FOLDER_RECORD, broker_records

BACKUP_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type", "headers")


def start_topic_backup(records: DataFrame, backup_dir: str, checkpoint_dir: str, available_now: bool = False,
                       interval: str = "1 minute") -> StreamingQuery:
    """Land a stream of records, in the columns of the broker connector, unchanged in a Parquet table by topic.

    Nothing is decoded, so records that no consumer can read are kept too. The file sink logs which files each batch
    wrote, and readers of the table follow that log: a batch that runs again after a stop replaces its first attempt.
    """
    writer = (broker_records(records).select(*BACKUP_COLUMNS).writeStream.format("parquet").partitionBy("topic")
              .option("path", backup_dir).option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_topic_backup(spark: SparkSession, backup_dir: str) -> DataFrame:
    """All records landed so far."""
    return spark.read.schema(T.StructType([*FOLDER_RECORD.fields, T.StructField("topic", T.StringType())])).parquet(backup_dir).select(*BACKUP_COLUMNS)
