"""Reading legacy text reports: typed lines, snapshots, replays, lost snapshots, bad deltas.

A legacy report is one text file per consumer run: a header, then data lines
``rdd_id,key,total,delta `` in write order. Consecutive lines with the same ``rdd_id`` form
one snapshot, which lists every key seen so far in that run. After a restart the counter
falls back and the last snapshot is written again; a failed write loses a snapshot while the
totals move on.

Snapshots are numbered with a segmented scan over fixed-size chunks of each file, so a long
report is spread over many tasks instead of being read by one: each chunk finds the run
starts inside it, a small per-chunk table carries the last ``rdd_id`` and the number of runs
across chunk borders, and a join gives every line its snapshot number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schema import KEY

# Lines per chunk of the segmented scan.
CHUNK_LINES = 100_000


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Typed data lines; headers and cut-off or otherwise unparsable lines give no row.

    A data line has four comma fields, an integer ``rdd_id`` and a numeric total and delta
    once trimmed (``-0.00`` reads as negative zero). The key is the second field exactly.
    """
    parts = F.split(F.col("line"), ",", -1)
    typed = lines.select(
        "file_path", "line_no", "line", F.size(parts).alias("_n"),
        F.trim(F.get(parts, 0)).try_cast("long").alias("rdd_id"),
        F.get(parts, 1).alias(KEY),
        F.trim(F.get(parts, 2)).try_cast("double").alias("total"),
        F.trim(F.get(parts, 3)).try_cast("double").alias("delta_pct"))
    ok = (F.col("_n") == 4) & F.col("rdd_id").isNotNull() & F.col("total").isNotNull() & F.col("delta_pct").isNotNull()
    return typed.where(ok).drop("_n")


def number_snapshots(parsed: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Add ``snapshot_no`` (1-based per file) and ``prev_rdd_id`` (the previous parsed line's)."""
    chunked = parsed.withColumn("_chunk", F.floor(F.col("line_no") / chunk_lines).cast("long"))
    in_chunk = Window.partitionBy("file_path", "_chunk").orderBy("line_no")
    chunked = chunked.withColumn("_prev", F.lag("rdd_id").over(in_chunk))
    inner_start = F.col("_prev").isNotNull() & (F.col("_prev") != F.col("rdd_id"))
    stats = chunked.groupBy("file_path", "_chunk").agg(
        F.min_by("rdd_id", "line_no").alias("_first_rdd"),
        F.max_by("rdd_id", "line_no").alias("_last_rdd"),
        F.count_if(inner_start).alias("_inner_starts"))
    by_chunk = Window.partitionBy("file_path").orderBy("_chunk")
    carried = F.lag("_last_rdd").over(by_chunk)
    stats = (stats.withColumn("_carried", carried)
             .withColumn("_starts", F.col("_inner_starts")
                         + F.when(F.col("_carried").isNull() | (F.col("_carried") != F.col("_first_rdd")), 1).otherwise(0))
             .withColumn("_before", F.coalesce(F.sum("_starts").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0))))
    joined = chunked.join(stats.select("file_path", "_chunk", "_carried", "_before"), ["file_path", "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_carried"))
    starts = (prev.isNull() | (prev != F.col("rdd_id"))).cast("long")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (joined.withColumn("prev_rdd_id", prev)
            .withColumn("snapshot_no", F.col("_before") + F.sum(starts).over(upto))
            .drop("_chunk", "_prev", "_carried", "_before"))


def snapshots(numbered: DataFrame) -> DataFrame:
    """One row per snapshot: first line, ``rdd_id``, the previous snapshot's and its size."""
    return numbered.groupBy("file_path", "snapshot_no").agg(
        F.min("line_no").alias("first_line_no"), F.any_value("rdd_id").alias("rdd_id"),
        F.min_by("prev_rdd_id", "line_no").alias("previous_rdd_id"), F.count(F.lit(1)).alias("rows"))


def _line_body(line: Column) -> Column:
    """A data line without its ``rdd_id`` field."""
    return F.regexp_replace(line, "^[^,]*,", "")


def replays(numbered: DataFrame) -> DataFrame:
    """Snapshots written again after a restart: ``rdd_id`` below the previous snapshot's.

    ``same_as_previous`` compares the two snapshots' lines without ``rdd_id`` as multisets,
    exactly: the lines of replayed snapshots and of the snapshots before them are counted
    per text, and any count that differs makes the pair unequal.
    """
    snaps = snapshots(numbered)
    found = snaps.where(F.col("previous_rdd_id").isNotNull() & (F.col("rdd_id") < F.col("previous_rdd_id")))
    keys = found.select("file_path", F.col("snapshot_no").alias("_replay"))
    body = numbered.select("file_path", "snapshot_no", _line_body(F.col("line")).alias("_body"))
    as_replay = body.join(keys, (body.file_path == keys.file_path) & (body.snapshot_no == keys._replay)).select(
        body.file_path, "_replay", "_body", F.lit(1).alias("_in_replay"), F.lit(0).alias("_in_prev"))
    as_prev = body.join(keys, (body.file_path == keys.file_path) & (body.snapshot_no + 1 == keys._replay)).select(
        body.file_path, "_replay", "_body", F.lit(0).alias("_in_replay"), F.lit(1).alias("_in_prev"))
    counts = (as_replay.unionByName(as_prev).groupBy("file_path", "_replay", "_body")
              .agg(F.sum("_in_replay").alias("_a"), F.sum("_in_prev").alias("_b")))
    differs = (counts.where(F.col("_a") != F.col("_b")).select("file_path", F.col("_replay").alias("snapshot_no"))
               .distinct().withColumn("_differs", F.lit(True)))
    return (found.join(differs, ["file_path", "snapshot_no"], "left")
            .select("file_path", "first_line_no", "rdd_id", "previous_rdd_id", "rows",
                    F.col("_differs").isNull().alias("same_as_previous")))


def with_previous_totals(numbered: DataFrame) -> DataFrame:
    """Add the key's total in its previous line of the same file (null on its first line)."""
    w = Window.partitionBy("file_path", KEY).orderBy("line_no")
    return numbered.withColumn("previous_total", F.lag("total").over(w))


def _expected_delta(total: Column, previous: Column) -> Column:
    divisor = F.when(total == 0, F.lit(1.0)).otherwise(total)
    return F.lit(100.0) * ((total - F.coalesce(previous, F.lit(0.0))) / divisor)


def _tolerance(total: Column, previous: Column) -> Column:
    """How far a delta recomputed from printed totals may drift from the printed one.

    Both totals and the delta are rounded to two decimals; the smaller the new total, the more the
    rounding of either total moves the quotient.
    """
    size = F.when(total == 0, F.lit(1.0)).otherwise(F.abs(total))
    return F.lit(0.006) + F.lit(0.51) / size * (1 + F.abs(F.coalesce(previous, F.lit(0.0))) / size)


def complete_lines(numbered: DataFrame) -> DataFrame:
    """Lines that were written whole: a data line ends in a space, which a cut-off one has lost."""
    return numbered.where(F.col("line").endswith(" "))


def delta_mismatches(numbered: DataFrame) -> DataFrame:
    """Lines whose printed delta disagrees with the totals printed before them.

    The expected delta is recomputed from the printed totals (the key's previous line in
    the same file, or 0 on its first line), allowing for their two-decimal rounding.
    Lines inside replayed snapshots are marked, since a replay repeats old deltas. Totals that print as zero are left
    out: the total that the delta was divided by may have been a tiny remainder of additions.
    """
    snaps = snapshots(numbered).select(
        "file_path", "snapshot_no",
        (F.col("previous_rdd_id").isNotNull() & (F.col("rdd_id") < F.col("previous_rdd_id"))).alias("in_replay"))
    prev = with_previous_totals(complete_lines(numbered)).join(snaps, ["file_path", "snapshot_no"])
    expected = _expected_delta(F.col("total"), F.col("previous_total"))
    bad = (F.isnan(F.col("delta_pct")) != F.isnan(expected)) | (
        ~F.isnan(expected) & (F.abs(F.col("delta_pct") - expected) > _tolerance(F.col("total"), F.col("previous_total"))))
    return (prev.where(bad & (F.col("total") != 0)).select("file_path", "line_no", "rdd_id", KEY, "total", "previous_total", "delta_pct",
                                   F.round(expected, 2).alias("expected_delta_pct"), "in_replay"))


def lost_snapshots(numbered: DataFrame) -> DataFrame:
    """Places where a snapshot went missing while the totals moved on.

    Between two consecutive snapshots of a run, a key's change of total should be what its
    new delta says the batch added. When a snapshot was lost, the total also holds the lost
    batch's sum, so the printed delta no longer explains the step (``keys_out_of_step``).
    The counter step is the second signal: 7 or 8 between adjacent batches, so a step of
    9 or more means about ``step / 7.5 - 1`` lost snapshots even when no total
    moved. Totals that print as zero say nothing here. Replayed snapshots and the snapshot right after one are skipped, since a restart
    breaks both signals.
    """
    snaps = snapshots(numbered).withColumn(
        "is_replay", F.col("previous_rdd_id").isNotNull() & (F.col("rdd_id") < F.col("previous_rdd_id")))
    after = snaps.select("file_path", (F.col("snapshot_no") + 1).alias("snapshot_no"),
                         F.col("is_replay").alias("after_replay"))
    prev_total = with_previous_totals(complete_lines(numbered))
    implied_sum = F.col("delta_pct") / 100.0 * F.when(F.col("total") == 0, 1.0).otherwise(F.col("total"))
    step = F.col("total") - F.col("previous_total")
    off = F.col("previous_total").isNotNull() & (F.col("total") != 0) & (
        F.abs(step - implied_sum) > F.lit(0.011) + (F.abs(F.col("total")) + F.abs(F.col("delta_pct"))) * 1e-4)
    per_snapshot = prev_total.groupBy("file_path", "snapshot_no").agg(
        F.count_if(F.col("previous_total").isNotNull()).alias("keys_checked"),
        F.count_if(off).alias("keys_out_of_step"))
    joined = (snaps.join(per_snapshot, ["file_path", "snapshot_no"])
              .join(after, ["file_path", "snapshot_no"], "left"))
    counter_step = F.col("rdd_id") - F.col("previous_rdd_id")
    jump = counter_step > 8
    usable = ~F.col("is_replay") & ~F.coalesce(F.col("after_replay"), F.lit(False))
    lost = F.greatest(F.round(counter_step / 7.5).cast("long") - 1, F.lit(1).cast("long"))
    return (joined.where(usable & ((F.col("keys_out_of_step") > 0) | jump))
            .select("file_path", "first_line_no", "rdd_id", "previous_rdd_id", counter_step.alias("counter_step"),
                    lost.alias("lost_snapshots"), "keys_checked", "keys_out_of_step"))
