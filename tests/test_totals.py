"""Batch sums, carry-forward, running totals and delta percent in table form."""

import math
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.operators.report import format_report
from ledgerflow.operators.totals import batch_sums, carry_forward, latest_totals, running_totals

# Made-up state edge cases: new keys, a batch sum, an idle key, an empty batch (2), half-up
# rounding, a later key, a zero total, a negative total and a refund.
EDGE_ROWS = [(0, "a", 5.0), (0, "b", 31.0), (1, "a", 1.0), (1, "a", 3.0), (3, "b", 1.0), (3, "c", 2.5),
             (4, "a", -9.0), (5, "a", -2.0), (5, "c", -0.5)]
EDGE_REPORT = {
    "0,a,5.00,100.00 ", "0,b,31.00,100.00 ",
    "1,a,9.00,44.44 ", "1,b,31.00,0.00 ",
    "2,a,9.00,0.00 ", "2,b,31.00,0.00 ",
    "3,a,9.00,0.00 ", "3,b,32.00,3.13 ", "3,c,2.50,100.00 ",
    "4,a,0.00,-900.00 ", "4,b,32.00,0.00 ", "4,c,2.50,0.00 ",
    "5,a,-2.00,100.00 ", "5,b,32.00,0.00 ", "5,c,2.00,-25.00 ",
}


def _rows(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, distributor_id string, value double")


def test_edge_cases_report_text(spark):
    report = running_totals(batch_sums(_rows(spark, EDGE_ROWS)))
    lines = [r.line for r in format_report(report).collect()]
    assert len(lines) == 15
    assert set(lines) == EDGE_REPORT


def test_sample_cycle_totals(spark):
    # The first nine recorded snapshots of the sample run, as per-batch inputs.
    inputs = [(0, "dist_a", 5.0), (1, "dist_a", 4.0), (2, "dist_b", 2.0), (4, "dist_b", 13.0),
              (5, "dist_a", 5.0), (5, "dist_b", 5.0), (6, "dist_a", 5.0), (7, "dist_a", 4.0), (7, "dist_b", 5.0),
              (8, "dist_a", 5.0), (8, "dist_b", 5.0), (8, "dist_c", 5.0)]
    report = {(r.batch_id, r.distributor_id): (round(r.total, 2), round(r.delta_pct, 2))
              for r in running_totals(batch_sums(_rows(spark, inputs))).collect()}
    assert report[(1, "dist_a")] == (9.0, 44.44)
    assert report[(3, "dist_b")] == (2.0, 0.0)
    assert report[(4, "dist_b")] == (15.0, 86.67)
    assert report[(6, "dist_a")] == (19.0, 26.32)
    assert report[(8, "dist_c")] == (5.0, 100.0)
    assert (2, "dist_c") not in report and len(report) == 9 + 7 + 1


def test_nan_spoils_key_and_odd_keys_stay_apart(spark):
    # Keys that differ only in case, spaces or Unicode form, and the empty key, are distinct.
    rows = [(0, "k", 1.0), (0, "K", 2.0), (0, "k ", 3.0), (0, "", 4.0), (0, "é", 5.0), (0, "é", 6.0),
            (1, "k", float("nan")), (2, "k", 1.0)]
    report = running_totals(batch_sums(_rows(spark, rows))).collect()
    by = {(r.batch_id, r.distributor_id): r for r in report}
    assert len({r.distributor_id for r in report}) == 6
    assert math.isnan(by[(1, "k")].total) and math.isnan(by[(2, "k")].total)
    assert by[(2, "K")].total == 2.0 and by[(2, "")].total == 4.0


def test_carry_forward_is_dense(spark):
    sums = batch_sums(_rows(spark, EDGE_ROWS))
    grid = carry_forward(sums).collect()
    assert len(grid) == 15
    by = {(r.batch_id, r.distributor_id): (r.batch_sum, r.rows) for r in grid}
    assert by[(1, "a")] == (4.0, 2)
    assert by[(2, "a")] == (0.0, 0) and by[(2, "b")] == (0.0, 0)
    assert (2, "c") not in by


def test_long_gaps_are_generated_in_blocks(spark):
    rows = [(0, "a", 1.0), (10_000, "b", 1.0)]
    report = running_totals(batch_sums(_rows(spark, rows)))
    counts = {r.distributor_id: r["count"] for r in report.groupBy("distributor_id").count().collect()}
    assert counts == {"a": 10_001, "b": 1}
    assert report.where(F.col("batch_id") == 10_000).count() == 2


def test_latest_totals(spark):
    latest = {r.distributor_id: r for r in latest_totals(_rows(spark, EDGE_ROWS)).collect()}
    assert latest["a"].batch_id == 5 and latest["a"].total == -2.0 and latest["a"].delta_pct == 100.0
    assert latest["b"].delta_pct == 0.0
    assert round(latest["c"].delta_pct, 6) == -25.0


def test_final_law_any_batching(spark):
    from ledgerflow.operators.totals import final_totals
    rows = [(i % 7, f"k{i % 5}", float(i % 11)) for i in range(500)]
    df = _rows(spark, rows)
    finals = {r.distributor_id: r.total for r in final_totals(df).collect()}
    for width in (1, 3):
        rebatched = df.withColumn("batch_id", F.floor(F.col("batch_id") / width).cast("long"))
        report = running_totals(batch_sums(rebatched))
        last = report.agg(F.max("batch_id")).first()[0]
        got = {r.distributor_id: r.total for r in report.where(F.col("batch_id") == last).collect()}
        assert got == finals


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.sampled_from(["a", "b", "c", "", "A"]), st.integers(-50, 50)),
                min_size=1, max_size=80),
       st.integers(1, 7))
def test_report_laws(spark, rows, width):
    # Whole amounts are exact in doubles, so totals must not depend on batching or order.
    df = _rows(spark, [(b, k, float(v)) for b, k, v in rows])
    rebatched = df.withColumn("batch_id", F.floor(F.col("batch_id") / width).cast("long"))
    report = running_totals(batch_sums(rebatched.orderBy(F.rand(7)))).collect()
    last = max(b for b, _, _ in rows) // width
    first = defaultdict(lambda: last + 1)
    sums = defaultdict(float)
    for b, k, v in rows:
        first[k] = min(first[k], b // width)
        sums[k] += v
    by_key = defaultdict(list)
    for r in report:
        by_key[r.distributor_id].append(r)
    assert set(by_key) == set(sums)
    for k, krows in by_key.items():
        krows.sort(key=lambda r: r.batch_id)
        assert [r.batch_id for r in krows] == list(range(first[k], last + 1))
        assert krows[-1].total == sums[k]


def test_block_size_does_not_matter(spark):
    """Amounts are exact in binary, so every order of additions gives the same totals."""
    rows = [(b * b % 977, k, float(b % 9) - 3.5) for b in range(600) for k in ("hot", None, "")[:1 + (b % 7 == 0) * 2]]
    sums = batch_sums(spark.createDataFrame(rows, "batch_id long, distributor_id string, value double")).checkpoint()

    def found(job, block):
        return sorted(map(tuple, job(sums, block=block).collect()), key=repr)

    for job in (running_totals, carry_forward):
        assert found(job, 1) == found(job, 7) == found(job, 10_000)


def test_one_distributor_is_summed_in_many_tasks(spark):
    sums = spark.range(200_000).selectExpr("id AS batch_id", "'hot' AS distributor_id", "1D AS batch_sum")
    report = running_totals(sums, end=F.lit(199_999).cast("long"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would gather a table as small as this one
    try:
        tasks = report.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.max("total").alias("last")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(t.rows for t in tasks) == 200_000 and max(t.last for t in tasks) == 200_000
    assert len(tasks) > 2 and max(t.rows for t in tasks) < 120_000
