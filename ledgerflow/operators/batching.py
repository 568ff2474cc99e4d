"""Cutting transactions into tumbling batches and keeping only what the sums need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.timing import batch_of, now_epoch_seconds
from ledgerflow.schema import AMOUNT, BATCH, KEY


def tumbling_batches(df: DataFrame, time_col: str, width_s: int, batch_col: str = BATCH) -> DataFrame:
    """Tag each row with the tumbling batch its arrival time falls in.

    A batch is ``floor(epoch seconds / width_s)``; rows are never late or dropped, because
    the batch is decided by arrival time alone.
    """
    return df.withColumn(batch_col, batch_of(F.col(time_col), width_s))


def stamp_ingest_time(df: DataFrame, time_col: str | None = None, out_col: str = "epoch_s") -> DataFrame:
    """Give each row its send time in whole epoch seconds.

    Without ``time_col`` the time is the moment the query runs (one reading per query, as
    ``current_timestamp`` works); with it, a recorded time is replayed instead.
    """
    stamp = now_epoch_seconds() if time_col is None else F.unix_seconds(F.col(time_col))
    return df.withColumn(out_col, stamp)


def project_amounts(df: DataFrame, key: str = KEY, amount: str = AMOUNT,
                    batch_col: str = BATCH) -> DataFrame:
    """Keep the distributor and the amount (and the batch id when there is one)."""
    cols = ([batch_col] if batch_col in df.columns else []) + [key, amount]
    return df.select(*cols)
