"""Legacy text reports: parsing, snapshots, replays, lost snapshots and delta checks."""

import math

from ledgerflow.operators.legacy import (delta_mismatches, lost_snapshots, number_snapshots, parse_report_lines,
                                         replays)

# A made-up report: batches 10, 17, 25 (a and b), a lost batch between 25 and 40, a restart
# that replays 40 as 3, then 11, and a cut-off last line.
REPORT = [
    "rdd_id,key,sum,delta %",
    "10,a,5.00,100.00 ",
    "17,a,9.00,44.44 ", "17,b,2.00,100.00 ",
    "25,a,9.00,0.00 ", "25,b,-2.00,200.00 ",
    "40,a,20.00,25.00 ", "40,b,-2.00,-0.00 ",
    "3,a,20.00,25.00 ", "3,b,-2.00,-0.00 ",
    "11,a,21.00,4.76 ", "11,b,-2.00,-0.00 ",
    "18,a,21.0",
]


def _numbered(spark, chunk_lines=3):
    df = spark.createDataFrame([("r.csv", i + 1, line) for i, line in enumerate(REPORT)],
                               "file_path string, line_no long, line string")
    return number_snapshots(parse_report_lines(df), chunk_lines=chunk_lines)


def test_parse_and_snapshots(spark):
    rows = {r.line_no: r for r in _numbered(spark).collect()}
    assert sorted(rows) == list(range(2, 13))
    assert math.copysign(1.0, rows[8].delta_pct) == -1.0
    assert [rows[i].snapshot_no for i in range(2, 13)] == [1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6]


def test_snapshot_numbers_do_not_depend_on_chunks(spark):
    a = sorted((r.line_no, r.snapshot_no) for r in _numbered(spark, 2).collect())
    b = sorted((r.line_no, r.snapshot_no) for r in _numbered(spark, 1000).collect())
    assert a == b


def test_replays(spark):
    got = [(r.first_line_no, r.rdd_id, r.previous_rdd_id, r.rows, r.same_as_previous)
           for r in replays(_numbered(spark)).collect()]
    assert got == [(9, 3, 40, 2, True)]


def test_lost_snapshot_and_bad_deltas(spark):
    gaps = [(r.first_line_no, r.counter_step, r.keys_out_of_step) for r in lost_snapshots(_numbered(spark)).collect()]
    assert gaps == [(7, 15, 1)]
    flagged = {(r.line_no, r.in_replay) for r in delta_mismatches(_numbered(spark)).collect()}
    assert (7, False) in flagged and (9, True) in flagged
    assert all(line not in {i for i, _ in flagged} for line in (2, 3, 4, 5, 6, 11))


def _made_up(spark, lines):
    df = spark.createDataFrame([("r.csv", i + 1, line) for i, line in enumerate(lines)], "file_path string, line_no long, line string")
    return number_snapshots(parse_report_lines(df))


def test_rounding_of_a_large_refund_is_not_an_error(spark):
    """900.004 falls to 1.004: the printed delta comes from the exact totals."""
    report = _made_up(spark, ["7,a,900.00,100.00 ", "14,a,1.00,-89541.83 ", "21,a,5.00,80.00 ", "28,a,9.00,1"])
    assert delta_mismatches(report).count() == 0
    assert lost_snapshots(report).count() == 0


def test_long_gap_is_reported(spark):
    report = _made_up(spark, ["7,a,9.00,100.00 ", "107,a,9.00,0.00 "])
    assert [(r.counter_step, r.lost_snapshots) for r in lost_snapshots(report).collect()] == [(100, 12)]


def test_total_that_prints_as_zero_is_no_error(spark):
    """0.1 + 0.2 - 0.3 leaves a tiny total, which its correct delta was divided by."""
    report = _made_up(spark, ["7,a,0.10,100.00 ", "14,a,0.30,66.67 ", "21,a,0.00,-540431955284459400.00 ", "28,a,2.00,100.00 "])
    assert delta_mismatches(report).count() == 0
    assert lost_snapshots(report).count() == 0
