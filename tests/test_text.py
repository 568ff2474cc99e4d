"""Log and report text formats, the single-file export and line-numbered text scans."""
from ledgerflow.operators.report import export_report_text
from ledgerflow.session import new_work_dir


def test_export_has_one_header_and_sorted_rows(spark):
    rows = [(2, "b", 1.0, 100.0), (1, "b", 1.0, 100.0), (2, "a", 2.0, 0.0), (1, "é", 1.0, 1.0), (1, "Z", 1.0, 1.0)]
    report = spark.createDataFrame(rows, "batch_id long, distributor_id string, total double, delta_pct double")
    out = new_work_dir(spark, "export-test")
    got = [(r.line_no, r.line) for r in export_report_text(report.repartition(3), out, single_file=True)
           .orderBy("line_no").collect()]
    assert got == [(1, "rdd_id,key,sum,delta %"), (2, "1,Z,1.00,1.00 "), (3, "1,b,1.00,100.00 "),
                   (4, "1,é,1.00,1.00 "), (5, "2,a,2.00,0.00 "), (6, "2,b,1.00,100.00 ")]
    empty = export_report_text(report.limit(0), new_work_dir(spark, "export-empty"), single_file=True).collect()
    assert [(r.line_no, r.line) for r in empty] == [(1, "rdd_id,key,sum,delta %")]


def test_export_parts_read_in_name_order(spark):
    rows = [(b, f"k{k}", 1.0, 0.0) for b in range(30) for k in range(5)]
    report = spark.createDataFrame(rows, "batch_id long, distributor_id string, total double, delta_pct double")
    parts = export_report_text(report.repartition(4), new_work_dir(spark, "export-parts")).collect()
    text = [r.line for r in sorted(parts, key=lambda r: (r.file_path, r.line_no))]
    assert text[0] == "rdd_id,key,sum,delta %"
    assert text[1:] == [f"{b},k{k},1.00,0.00 " for b in range(30) for k in range(5)]
