"""Report text: legacy line format and a single-file export with one header line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import REPORT_HEADER, report_line
from ledgerflow.schema import BATCH, KEY
from ledgerflow.sources.text import join_parts, scan_lines


def format_report(report: DataFrame) -> DataFrame:
    """``batch_id, distributor_id, line`` with ``line = batch,key,total,delta `` (two decimals)."""
    return report.select(BATCH, KEY, report_line(F.col(BATCH), F.col(KEY), F.col("total"),
                                                 F.col("delta_pct")).alias("line"))


def export_report_text(report: DataFrame, out_dir: str, single_file: bool = False) -> DataFrame:
    """Write the report as legacy text: the header line, then rows by batch and key.

    The rows are range-partitioned, formatted and sorted in parallel, and each sorted range is written
    as its own part file, so the parts read in order of their numbers form the report text. With
    ``single_file``, for consumers that need exactly one file, the finished parts are joined byte by byte to
    ``report.csv``. Returns the written lines read back with their line numbers (per part file without
    ``single_file``).
    """
    spark = report.sparkSession
    rows = format_report(report).select(F.lit(1).alias("_h"), BATCH, KEY, "line")
    header = spark.range(1).select(F.lit(0).alias("_h"), F.lit(None).cast("long").alias(BATCH),
                                   F.lit(None).cast("string").alias(KEY), F.lit(REPORT_HEADER).alias("line"))
    ordered = header.unionByName(rows).orderBy("_h", BATCH, KEY).select("line")
    if not single_file:
        ordered.write.text(out_dir)
        return scan_lines(spark, out_dir).select("file_path", "line_no", "line")
    parts = f"{out_dir.rstrip('/')}/_parts"
    ordered.write.text(parts)
    join_parts(spark, parts, f"{out_dir.rstrip('/')}/report.csv")
    return scan_lines(spark, out_dir).select("line_no", "line")
