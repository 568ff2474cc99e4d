"""Finding transactions that never reached their topic.

Messages carry no transaction id, so transactions are compared as a multiset: the ids exactly, the amounts as numbers
(NaN equals NaN). Lines and messages are counted in one aggregate, so no join is needed and a transaction that occurs very
often is counted before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.totals import explode_batches
from ledgerflow.schema import AMOUNT, KEY, POS


def lost_transactions(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Transactions with fewer messages in ``received`` than rows in ``sent``: how many of each, and how many are missing."""
    fields = [KEY, POS, AMOUNT]
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = sent.select(*fields, one.alias("lines"), none.alias("messages")).unionByName(
        received.select(*fields, none.alias("lines"), one.alias("messages")))
    counts = both.groupBy(*fields).agg(F.sum("lines").alias("lines"), F.sum("messages").alias("messages"))
    return counts.withColumn("resent", F.col("lines") - F.col("messages")).where("resent > 0")


def missing_copies(lost: DataFrame) -> DataFrame:
    """One row for every missing message."""
    return explode_batches(lost.withColumn("_one", F.lit(1).cast("long")), "_one", "resent", "_copy").select(KEY, POS, AMOUNT)
