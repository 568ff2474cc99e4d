"""Jobs over ``report_lines``: legacy text reports written by earlier consumer runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.legacy import (delta_mismatches, lost_snapshots, number_snapshots, parse_report_lines,
                                         replays)
from ledgerflow.schema import KEY
from ledgerflow.session import checkpoint_root
from ledgerflow.sources.tables import read_table


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_report_lines(read_table(spark, folder, "report_lines"))


def _numbered(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines with snapshot numbers, computed once and checkpointed to the shared
    checkpoint folder, since the analyses below read them in several branches."""
    checkpoint_root(spark)
    return number_snapshots(_parsed(spark, folder)).checkpoint()


def parse_legacy_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy text reports as a typed table, one row per parsable data line."""
    return _parsed(spark, folder).select("file_path", "line_no", "rdd_id", KEY, "total", "delta_pct")


def legacy_latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Latest printed total and delta of every distributor in each legacy report."""
    latest = _parsed(spark, folder).groupBy("file_path", KEY).agg(
        F.max_by(F.struct("total", "delta_pct", "rdd_id", "line_no"), "line_no").alias("last"))
    return latest.select("file_path", KEY, "last.total", "last.delta_pct", "last.rdd_id", "last.line_no")


def legacy_report_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots a restarted consumer wrote again, where the batch counter falls back."""
    return replays(_numbered(spark, folder))


def check_legacy_report_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines whose printed delta disagrees with the totals printed before them."""
    return delta_mismatches(_numbered(spark, folder))


def legacy_report_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots lost because their write failed while the totals moved on."""
    return lost_snapshots(_numbered(spark, folder))


# Checking SQL (DuckDB).
PARSE_LEGACY_REPORTS_SQL = """
WITH p AS (
  SELECT file_path, line_no, string_split(line, ',') AS f FROM report_lines),
t AS (
  SELECT file_path, line_no, TRY_CAST(trim(f[1]) AS BIGINT) AS rdd_id, f[2] AS distributor_id,
         TRY_CAST(trim(f[3]) AS DOUBLE) AS total, TRY_CAST(trim(f[4]) AS DOUBLE) AS delta_pct, len(f) AS n
  FROM p)
SELECT file_path, line_no, rdd_id, distributor_id, total, delta_pct FROM t
WHERE n = 4 AND rdd_id IS NOT NULL AND total IS NOT NULL AND delta_pct IS NOT NULL"""

LEGACY_LATEST_TOTALS_SQL = f"""
SELECT file_path, distributor_id, arg_max(total, line_no) AS total, arg_max(delta_pct, line_no) AS delta_pct,
       arg_max(rdd_id, line_no) AS rdd_id, max(line_no) AS line_no
FROM ({PARSE_LEGACY_REPORTS_SQL}) GROUP BY 1, 2"""

LEGACY_REPORT_REPLAYS_SQL = f"""
WITH p AS (
  SELECT *, regexp_replace(l.line, '^[^,]*,', '') AS body
  FROM ({PARSE_LEGACY_REPORTS_SQL}) q JOIN report_lines l USING (file_path, line_no)),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> rdd_id THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_path ORDER BY line_no) AS snap
  FROM (SELECT *, lag(rdd_id) OVER (PARTITION BY file_path ORDER BY line_no) AS prev FROM p)),
snaps AS (
  SELECT file_path, snap, min(line_no) AS first_line_no, any_value(rdd_id) AS rdd_id,
         arg_min(prev, line_no) AS previous_rdd_id, count(*) AS rows,
         list_sort(list(body)) AS bodies
  FROM s GROUP BY 1, 2)
SELECT a.file_path, a.first_line_no, a.rdd_id, a.previous_rdd_id, a.rows, a.bodies = b.bodies AS same_as_previous
FROM snaps a JOIN snaps b ON a.file_path = b.file_path AND b.snap = a.snap - 1
WHERE a.rdd_id < a.previous_rdd_id"""
