"""Odd amounts, refunds without a sale, broken uploads, statements and the topic by distributor."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators.audit import implausible, statements, unmatched_refunds
from ledgerflow.operators.messages import encode_messages
from ledgerflow.plans import audit, topic
from ledgerflow.session import new_work_dir
from ledgerflow.sources.topics import Topic, read_topic

ROWS = "distributor_id string, at long, value double"


def _plain(rows):
    return sorted((tuple(round(v, 4) if isinstance(v, float) and v == v and abs(v) != float("inf") else str(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", [(audit.implausible_amounts, audit.IMPLAUSIBLE_AMOUNTS_SQL),
                                     (audit.distributor_statements, audit.DISTRIBUTOR_STATEMENTS_SQL)], ids=["amounts", "statements"])
def test_job_matches_sql(spark, duck, tables_dir, job, sql):
    found, want = job(spark, tables_dir), duck.execute(sql)
    assert found.columns == [d[0] for d in want.description]
    dates = [c for c, t in found.dtypes if t == "timestamp"]
    assert _plain(found.drop(*dates).collect()) == _plain([[v for v, d in zip(r, found.columns) if d not in dates] for r in want.fetchall()])


def test_amounts_far_from_the_median(spark):
    rows = [("a", 0, v) for v in (1.0, -2.0, 3.0, 4.0, 2500.0, -2501.0, float("nan"), float("-inf"))] + [("b", 0, float("nan"))]
    found = implausible(spark.createDataFrame(rows, ROWS)).collect()
    assert _plain([(r.distributor_id, r.value, r.usual_amount) for r in found]) == _plain(
        [("a", float("nan"), 3.5), ("a", float("-inf"), 3.5), ("b", float("nan"), None)])
    assert implausible(spark.createDataFrame(rows, ROWS), factor=714.5).count() == 4


def test_refunds_take_back_earlier_sales(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.randint(0, 40), rng.choice([5.0, -5.0, 2.5, -2.5, -2.5, 0.0, float("nan")])) for _ in range(300)]
    open_sales, expected = defaultdict(int), defaultdict(lambda: [0, 0])
    for key, at, value in sorted(rows, key=lambda r: (r[1], not r[2] > 0)):
        if value > 0:
            open_sales[key, value] += 1
        elif value < 0:
            expected[key, at, value][0] += 1
            if open_sales[key, -value]:
                open_sales[key, -value] -= 1
            else:
                expected[key, at, value][1] += 1
    found = unmatched_refunds(spark.createDataFrame(rows, ROWS), "at").collect()
    assert sorted(map(tuple, found)) == sorted((*k, *v) for k, v in expected.items() if v[1])


def test_repeated_refunds_without_time_or_distributor(spark):
    rows = [(None, None, -5.0), (None, None, -5.0), (None, None, 5.0), (None, 1, -5.0), (None, 2, 5.0), ("a", 1, -5.0), ("a", 1, -5.0), ("a", 1, None)]
    found = unmatched_refunds(spark.createDataFrame(rows, ROWS), "at").collect()
    assert _plain(found) == _plain([(None, None, -5.0, 2, 1), (None, 1, -5.0, 1, 1), ("a", 1, -5.0, 2, 2)])
    assert unmatched_refunds(spark.createDataFrame([], ROWS), "at").count() == 0


def test_refunds_are_shuffled_once(spark, shuffled_rows):
    rows = [(f"d{i % 7}", i, 5.0 - 10 * (i % 3 == 0)) for i in range(900)]
    assert shuffled_rows(unmatched_refunds(spark.createDataFrame(rows, ROWS), "at")) == [900]


def test_broken_uploads(spark):
    # Made-up files: a whole one, its beginning, two equal ones, and one that differs in white space.
    files = {"/b": ["a,p,1", "a,p", "a,p,2", "a,p,3"], "/b.part": ["a,p,1", "a,p"], "/a": ["a,p,1", "a,p", "a,p,2"],
             "/c": ["x,p,NaN", "x,p,1"], "/d": ["x,p,NaN", "x,p,1"], "/e": ["x,p,NaN", "x,p,1 "], "/f": ["a,p", "a,p,1"]}
    lines = spark.createDataFrame([(f, i, t) for f, text in files.items() for i, t in enumerate(text, 1)],
                                  "file_path string, line_no long, line string")
    found = audit.broken_uploads(lines).select("file_path", "complete_path", "lines", "good_lines", "double_amount").collect()
    assert sorted((*r[:4], str(r[4])) for r in found) == [
        ("/a", "/b", 3, 2, "3.0"), ("/b.part", "/b", 2, 1, "1.0"), ("/d", "/c", 2, 2, "nan")]


LINES = "file_path string, line_no long, line string"


def test_broken_uploads_match_pairwise_comparison(spark):
    # Made-up files of few different lines, one of them null, so that many begin like others; line numbers start anywhere, even at null.
    rng = random.Random(4)
    files = {f"/{i:02}": [rng.choice(["a,p,1", "a,p", None]) for _ in range(rng.randint(1, 7))] for i in range(60)}
    rows = [(f, rng.choice([None, 0]) if i == 0 else 3 * i, t) for f, text in files.items() for i, t in enumerate(text)]
    rng.shuffle(rows)
    expected = []
    for name, text in files.items():
        best = min((-len(t), f) for f, t in files.items() if t[:len(text)] == text)[1]
        if best != name:
            expected.append((name, best, len(text), text.count("a,p,1"), float(text.count("a,p,1"))))
    found = audit.broken_uploads(spark.createDataFrame(rows + [(None, 1, "a,p,1")], LINES))
    assert found.columns == ["file_path", "complete_path", "lines", "good_lines", "double_amount"]
    assert len(expected) > 20 and sorted(map(tuple, found.collect())) == expected
    assert audit.broken_uploads(spark.createDataFrame([], LINES)).count() == 0


def test_files_unlike_any_other_shuffle_their_lines_once(spark, shuffled_rows):
    rows = [(f"/{f}", i, f"d{f},p,{i}") for f in range(10) for i in range(300)]
    assert sum(shuffled_rows(audit.broken_uploads(spark.createDataFrame(rows, LINES)))) < 1.1 * len(rows)


def test_statements_follow_each_other(spark):
    rows = [("a", None, 5.0), ("a", "2026-01-01", -2.0), ("a", "2026-01-01", 1.0), ("a", "2026-03-01", float("nan")), ("b", "2026-03-01", 0.0)]
    table = spark.createDataFrame(rows, "distributor_id string, month string, value double").withColumn("month", F.col("month").cast("date"))
    found = [tuple(map(str, r)) for r in statements(table).orderBy("distributor_id", F.col("month").asc_nulls_first()).collect()]
    assert found == [("a", "None", "0.0", "5.0", "0.0", "1", "5.0"), ("a", "2026-01-01", "5.0", "1.0", "-2.0", "2", "4.0"),
                     ("a", "2026-03-01", "4.0", "nan", "0.0", "1", "nan"), ("b", "2026-03-01", "0.0", "0.0", "0.0", "1", "0.0")]


def test_only_keys_and_values_are_shuffled_to_find_repeated_sends(spark, tmp_path):
    # Made-up messages: repeats of finite and endless amounts, equal ones without a key, and a repeated one that can't be decoded.
    inf = float("inf")
    sent = [(1, "a", 2.5)] * 3 + [(2, "a", 2.5), (None, "a", 1.0), (None, "a", 1.0), (1, "b", inf), (1, "b", inf), (1, "c", float("nan")), (3, "c", 1.0), (3, "c", 1.0)]
    rows = spark.createDataFrame([(*r, "p", i) for i, r in enumerate(sent)], "epoch_s long, distributor_id string, value double, pos_id string, offset long")
    records = encode_messages(rows, keep=("offset",)).withColumns({"topic": F.lit("pos-transactions"), "partition": F.lit(4)})
    records.write.parquet(f"{tmp_path}/good/topic_records.parquet")
    found = topic.repeated_send_impact(spark, f"{tmp_path}/good")
    assert _plain(found.collect()) == _plain([("a", 6, 12.0, 2, 5.0), ("b", 2, inf, 1, inf), ("c", 3, float("nan"), 1, 1.0)])
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    sends, sums = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)[:2]
    assert re.fullmatch(r"key#\d+, value#\d+, count#\d+L", sends) and "distributor_id#" in sums
    bad = records.where("offset < 2").withColumns({"value": F.lit(b"?"), "offset": F.lit(77).cast("long")})
    records.unionByName(bad).write.parquet(f"{tmp_path}/bad/topic_records.parquet")
    with pytest.raises(Exception, match="undecodable message partition=4 offset=77"):
        topic.repeated_send_impact(spark, f"{tmp_path}/bad").collect()


def test_topic_by_distributor(spark, tables_dir):
    found = topic.rekey_topic_by_distributor(spark, tables_dir).collect()
    old = {(r.partition, r.offset): r for r in topic.topic_records(spark, tables_dir).collect()}
    assert len(found) == len(old) and all(
        (bytes(r.value), r.old_key) == (bytes(old[r.old_partition, r.old_offset].value), old[r.old_partition, r.old_offset].key) for r in found)
    offsets, by_key = defaultdict(list), defaultdict(list)
    for r in found:
        offsets[r.partition].append(r.offset)
        by_key[bytes(r.key)].append(r)
    assert len(offsets) > 1 and all(sorted(o) == list(range(len(o))) for o in offsets.values())
    for rows in by_key.values():
        rows.sort(key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and len({r.partition for r in rows}) == 1
        arrivals = [(old[r.old_partition, r.old_offset].timestamp, r.old_partition, r.old_offset) for r in rows]
        assert arrivals == sorted(arrivals) and [r.offset for r in rows] == sorted(r.offset for r in rows)


def test_one_distributors_partition_is_written_by_many_tasks(spark, tables_dir):
    """However many messages a partition has, no task sorts more than a stretch of it."""
    t = Topic("by-distributor", new_work_dir(spark, "stretches"))
    records = topic.topic_records(spark, tables_dir)
    topic.publish_by_distributor(records, t, partitions=1, task_rows=200)
    found = read_topic(spark, t).select("offset", "key", F.input_file_name().alias("file"))
    assert found.agg(F.count_distinct("file")).first()[0] > 1
    assert found.agg(F.min("offset"), F.max("offset"), F.count_distinct("offset")).first() == (0, records.count() - 1, records.count())
    places = topic._positions(found, block=100)
    whole = places.withColumn("want", F.row_number().over(Window.partitionBy("key").orderBy("offset")))
    assert whole.where("position != want").isEmpty() and whole.count() == records.count()
