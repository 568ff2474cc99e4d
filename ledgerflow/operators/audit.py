"""Looking for transactions that can't be right: odd amounts, refunds without a sale, files uploaded twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schema import AMOUNT, KEY


def implausible(transactions: DataFrame, factor: float = 1000.0) -> DataFrame:
    """Rows whose amount is not finite or over ``factor`` times the distributor's ``usual_amount``, the median of all its amounts.

    Equal amounts are counted first, so the median of a distributor is taken over its different amounts only.
    """
    size = F.abs(AMOUNT)
    finite = ~F.isnan(AMOUNT) & (size < float("inf"))
    counted = transactions.where(finite).groupBy(F.col(KEY).alias("_key"), size.alias("_size")).agg(F.count("*").alias("_times"))
    usual = counted.groupBy("_key").agg(F.percentile("_size", F.lit(0.5), F.col("_times")).alias("usual_amount"))
    judged = transactions.join(usual, F.col(KEY).eqNullSafe(F.col("_key")), "left").drop("_key")
    return judged.where(~finite | (size > F.col("usual_amount") * factor))


def unmatched_refunds(transactions: DataFrame, time: str) -> DataFrame:
    """Refunds for which no earlier sale of the same amount is left to take back, per distributor, time and amount.

    Whatever sale each refund takes, the number of refunds left over up to some moment is the most by which refunds have ever
    outnumbered sales until then. So a running sum and a running maximum find them without pairing any rows. Rows of the same time
    share the same sums, so only the first of them differs from the row before it and stands for all.
    """
    value = F.col(AMOUNT)
    moves = transactions.where(~F.isnan(value) & (value != 0)).select(
        KEY, F.abs(value).alias("_size"), F.col(time).alias("refund_time"), (value < 0).cast("int").alias("_refund"))
    so_far = Window.partitionBy(KEY, "_size").orderBy("refund_time")
    ahead = moves.withColumns({"_refunds": F.sum("_refund").over(so_far), "_ahead": F.sum(2 * F.col("_refund") - 1).over(so_far)})
    worst = ahead.withColumn("_worst", F.greatest(F.max("_ahead").over(so_far), F.lit(0)))
    new = worst.withColumns({"refunds": F.col("_refunds") - F.lag("_refunds", 1, 0).over(so_far),
                             "unmatched": F.col("_worst") - F.lag("_worst", 1, 0).over(so_far)})
    return new.where("unmatched > 0").select(KEY, "refund_time", (-F.col("_size")).alias(AMOUNT), "refunds", "unmatched")


def cut_off_files(lines: DataFrame, *totals: Column) -> DataFrame:
    """Files whose lines are the first lines of a longer file, or of an equal one with a smaller path, with the longest such file.

    The beginning of a file up to any line is named by a 128-bit digest that grows line by line. Only files with the same first line
    can belong together. So a file is compared at its end and at lengths between those of the shortest and the next shorter file
    with its first line, and few digests are shuffled. ``totals`` are aggregates over all lines of a file, added to each file found.
    """
    lines = lines.where(F.col("file_path").isNotNull())
    text = F.xxhash64("line")
    first = F.coalesce(F.min(F.when(F.col("line_no").isNull(), text)), F.min_by(text, "line_no"))
    files = lines.groupBy("file_path").agg(F.count("*").alias("lines"), *totals, first.alias("_first"))
    alike = Window.partitionBy("_first").orderBy("lines")
    lengths = files.withColumns({"_shortest": F.first("lines").over(alike), "_shorter": F.lag("lines").over(alike)})
    order = Window.partitionBy("file_path").orderBy("line_no")
    numbered = lines.select("file_path", "line_no", "line", F.row_number().over(order).alias("_n"))
    digest = [F.bit_xor(F.xxhash64(*c)).over(order).alias(n) for n, c in (("_a", ("_n", "line")), ("_b", ("line", "_n")))]
    compared = numbered.select("file_path", "_n", *digest).join(lengths, "file_path").where("_n = lines OR _n BETWEEN _shortest AND _shorter")
    longest = F.min(F.struct(-F.col("lines"), F.col("file_path").alias("path"))).over(Window.partitionBy("_n", "_a", "_b"))
    return compared.withColumn("_best", longest).where("_n = lines AND _best.path != file_path").select(
        "file_path", F.col("_best.path").alias("complete_path"), *files.drop("file_path", "_first").columns)


def statements(transactions: DataFrame) -> DataFrame:
    """Opening and closing balance, sales and refunds of every distributor and ``month`` with transactions."""
    value, none = F.col(AMOUNT), F.lit(0.0)
    months = transactions.groupBy(KEY, "month").agg(
        F.coalesce(F.sum(F.when(value > 0, value)), none).alias("sales"),
        F.coalesce(F.sum(F.when(value < 0, value)), none).alias("refunds"), F.count("*").alias("transactions"))
    order = Window.partitionBy(KEY).orderBy(F.col("month").asc_nulls_first())
    closed = months.withColumn("closing", F.sum(F.col("sales") + F.col("refunds")).over(order))
    return closed.select(KEY, "month", F.lag("closing", 1, 0.0).over(order).alias("opening"), "sales", "refunds", "transactions", "closing")
