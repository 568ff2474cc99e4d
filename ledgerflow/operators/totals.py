"""Per-batch sums, carried-forward grids, running totals and delta percent.

The report has one row per distributor per batch, from the distributor's first batch with
input through the last batch of the input, idle batches included. A batch's total is the
previous total plus the batch sum, and ``delta_pct = 100 * ((total - previous) / d)`` with
``d = total``, or 1 when the total is 0 (so an idle key reports 0, and a key whose total
falls to 0 reports ``-100 * previous``).

Plan shape: the rows are first reduced to one row per (batch, key) with a partial and a
final hash aggregate, so a distributor holding a third of the rows costs no more than any
other after the map-side combine. Only those sums reach the windows. Running sums are made in two
levels: within blocks of ``SUM_BLOCK`` batches of a key, and across the key's blocks, so one key with very many
batches is spread over many tasks. Idle batches are generated afterwards from each sum row's gap to
the key's next active batch, so no grid is joined back and no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schema import AMOUNT, BATCH, KEY

# Idle batches are generated in blocks of this many, so that no single array grows with
# the length of a gap.
GAP_BLOCK = 4096

# Batches of a key that are summed in one task.
SUM_BLOCK = 4096


def batch_sums(df: DataFrame, key: str = KEY, amount: str = AMOUNT, batch_col: str = BATCH) -> DataFrame:
    """Sum of amounts and row count per batch and key (NaN if any amount is NaN)."""
    return (df.groupBy(batch_col, key)
            .agg(F.sum(amount).alias("batch_sum"), F.count(F.lit(1)).alias("rows")))


def last_batch(sums: DataFrame, batch_col: str = BATCH) -> Column:
    """The largest batch id of the input, as a scalar subquery."""
    return sums.agg(F.max(batch_col)).scalar()


def delta_pct(total: Column, previous: Column) -> Column:
    """The batch's share of the key's new total, in percent; a zero total divides by 1."""
    divisor = F.when(total == 0, F.lit(1.0)).otherwise(total)
    return F.lit(100.0) * ((total - previous) / divisor)


def explode_batches(df: DataFrame, first: str, last: str, out: str) -> DataFrame:
    """One row per integer ``first..last`` of each input row, generated in two steps.

    Block starts are exploded first and then the batches inside each block, so no single
    array holds more than GAP_BLOCK numbers however long the range is.
    """
    block = F.lit(GAP_BLOCK).cast("long")
    lo, hi = F.col(first), F.col(last)
    blocks = df.withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.floor((hi - lo) / block).cast("long"))))
    start = lo + F.col("_blk") * block
    return (blocks.withColumn(out, F.explode(F.sequence(start, F.least(start + block - 1, hi))))
            .drop("_blk"))


def _running(sums: DataFrame, key: str, batch_col: str, end: Column, block: int) -> DataFrame:
    """Add the key's total after each batch (``total``) and before it (``_prev``), and its last idle batch after it (``_last``)."""
    sums = sums.withColumn("_block", F.floor(F.col(batch_col) / block).cast("long"))
    inside = Window.partitionBy(key, "_block").orderBy(batch_col)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    folded = (sums.withColumn("_sum", F.sum("batch_sum").over(upto))
              .withColumn("_sum_before", F.lag("_sum", 1, 0.0).over(inside))
              .withColumn("_next", F.lead(batch_col).over(inside)))
    across = Window.partitionBy(key).orderBy("_block")
    blocks = sums.groupBy(key, "_block").agg(F.sum("batch_sum").alias("_block_sum"), F.min(batch_col).alias("_first"))
    blocks = blocks.select(
        F.col(key).alias("_key"), F.col("_block").alias("_of"), F.lead("_first").over(across).alias("_next_block"),
        F.coalesce(F.sum("_block_sum").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_offset"))
    joined = folded.join(blocks, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_block") == F.col("_of")))
    return joined.withColumns({"total": F.col("_offset") + F.col("_sum"), "_prev": F.col("_offset") + F.col("_sum_before"),
                               "_last": F.coalesce("_next", "_next_block", end + 1) - 1})


def carry_forward(sums: DataFrame, end: Column | None = None, key: str = KEY,
                  batch_col: str = BATCH, block: int = SUM_BLOCK) -> DataFrame:
    """Dense grid of batch sums: idle keys re-appear in every later batch with sum 0 and rows 0.

    ``sums`` has one row per active (batch, key) with ``batch_sum`` and ``rows``. Each key runs
    from its first active batch through ``end`` (by default the largest batch of ``sums``).
    """
    end = last_batch(sums, batch_col) if end is None else end
    g = _running(sums.select(batch_col, key, "batch_sum", "rows"), key, batch_col, end, block)
    b = F.col("_b")
    exploded = explode_batches(g.select(batch_col, key, "batch_sum", "rows", "_last"), batch_col, "_last", "_b")
    active = b == F.col(batch_col)
    return exploded.select(
        b.alias(batch_col), F.col(key),
        F.when(active, F.col("batch_sum")).otherwise(F.lit(0.0)).alias("batch_sum"),
        F.when(active, F.col("rows")).otherwise(F.lit(0).cast("long")).alias("rows"))


def running_totals(sums: DataFrame, end: Column | None = None, key: str = KEY,
                   batch_col: str = BATCH, block: int = SUM_BLOCK) -> DataFrame:
    """Dense report of running totals and delta percent from per-batch sums.

    Within a block of ``block`` batches the running total is a left fold of the batch sums in batch order, the same
    order of additions a streaming consumer makes. Another block size changes totals by no more than rounding.
    """
    end = last_batch(sums, batch_col) if end is None else end
    folded = _running(sums.select(batch_col, key, "batch_sum"), key, batch_col, end, block)
    b = F.col("_b")
    exploded = explode_batches(folded.select(batch_col, key, "total", "_prev", "_last"), batch_col, "_last", "_b")
    previous = F.when(b == F.col(batch_col), F.col("_prev")).otherwise(F.col("total"))
    return exploded.select(b.alias(batch_col), F.col(key), F.col("total"),
                           delta_pct(F.col("total"), previous).alias("delta_pct"))


def next_snapshot(previous: DataFrame, added: DataFrame, batch: int, key: str = KEY) -> DataFrame:
    """The report of batch ``batch`` from the snapshot before it and the amounts (``batch_sum``) read since.

    ``added`` may hold any number of rows per key. One aggregate gives the same totals as ``running_totals``.
    """
    none = F.lit(None).cast("double")
    parts = previous.select(key, F.col("total").alias("_before"), none.alias("_new")).unionByName(
        added.select(key, none.alias("_before"), F.col("batch_sum").alias("_new")))
    both = parts.groupBy(key).agg(F.sum("_before").alias("_before"), F.sum("_new").alias("_new"))
    total = F.coalesce(F.col("_before") + F.col("_new"), F.col("_before"), F.col("_new"))
    return both.select(F.lit(batch).cast("long").alias(BATCH), key, total.alias("total"),
                       delta_pct(total, F.coalesce(F.col("_before"), F.lit(0.0))).alias("delta_pct"))


def final_totals(df: DataFrame, key: str = KEY, amount: str = AMOUNT) -> DataFrame:
    """Total and row count per key over the whole input, independent of batching."""
    return df.groupBy(key).agg(F.sum(amount).alias("total"), F.count(F.lit(1)).alias("rows"))


def latest_totals(batched: DataFrame, key: str = KEY, amount: str = AMOUNT,
                  batch_col: str = BATCH) -> DataFrame:
    """Current total and latest delta of every key, as the report's last snapshot shows them.

    One aggregate pass: the total of all amounts and the sum inside the last batch of the
    input (0 when the key was idle there); ``delta_pct = 100 * (last sum / d)``.
    """
    end = batched.agg(F.max(batch_col)).scalar()
    in_last = F.when(F.col(batch_col) == end, F.col(amount))
    agg = batched.withColumn("_in_last", in_last).groupBy(key).agg(
        F.sum(amount).alias("total"), F.coalesce(F.sum("_in_last"), F.lit(0.0)).alias("_last_sum"))
    total = F.col("total")
    divisor = F.when(total == 0, F.lit(1.0)).otherwise(total)
    return agg.select(F.col(key), end.alias(batch_col), total,
                      (F.lit(100.0) * (F.col("_last_sum") / divisor)).alias("delta_pct"))
