"""Reading the Parquet tables a job runs on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    The scan is split as the files allow. Only with ``partitions`` are the rows spread round-robin, which
    shuffles the whole table: worth it for a small table in one row group before costly row-wise steps.
    """
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return table.repartition(partitions) if partitions else table
