"""The one-file export: many sorted parts, one text."""

from pyspark.sql import functions as F

from ledgerflow.operators.report import export_report_text
from ledgerflow.session import new_work_dir
from ledgerflow.streaming.store import child_names


def test_one_file_holds_the_sorted_report(spark):
    report = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("batch_id"), F.lit("é").alias("distributor_id"),
                                      (F.col("id") * 1.0).alias("total"), F.lit(0.0).alias("delta_pct"))
    out = new_work_dir(spark, "export-test")
    lines = export_report_text(report, out, single_file=True)
    text = [r.line for r in lines.orderBy("line_no").collect()]
    assert text[0] == "rdd_id,key,sum,delta %" and [int(t.split(",")[0]) for t in text[1:]] == list(range(5000))
    assert [n for n in child_names(spark, out) if not n.startswith(".")] == ["report.csv"]
