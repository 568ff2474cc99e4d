"""Shared pieces of the corpus operators: reading tables, stored intermediate results, word rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Table ``name`` of ``folder``, as stored: no spreading, so a scan never shuffles."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: what follows survives the loss of any executor without recomputing it,
    non-deterministic columns are fixed, and Spark knows the true size when it plans joins.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """Words between ASCII white space; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def rolling(items: Column, size: int) -> Column:
    """Every run of ``size`` consecutive items, each as a struct, in order."""
    shifted = [F.slice(items, i + 1, F.greatest(F.size(items), F.lit(1))).alias(f"w{i}") for i in range(size)]
    return F.slice(F.arrays_zip(*shifted), 1, F.greatest(F.size(items) - F.lit(size - 1), F.lit(0)))
