"""Streaming jobs over the smallest tables, against the same results written as SQL or as laws."""

import os

import pytest

from ledgerflow.plans import streams, topic


def test_latency_covers_all_batches(spark, tables_dir):
    batches = sorted(streams.consumer_batch_latency(spark, tables_dir).collect())
    assert [b.batch_id for b in batches] == list(range(len(batches))) and len(batches) >= 10
    assert sum(b.input_rows for b in batches) == topic.topic_records(spark, tables_dir).count()
    assert all(b.input_rows > 0 and b.steady == (b.batch_id > 0) and b.on_time == (b.duration_ms <= 3000) for b in batches)


def test_legacy_totals_go_on(spark, tables_dir):
    found = {r.distributor_id: r for r in streams.continue_legacy_totals(spark, tables_dir).collect()}
    messages = {r.distributor_id: r for r in topic.topic_final_totals(spark, tables_dir).collect()}
    assert messages.keys() <= found.keys()
    for key, row in found.items():
        total = row.opening_total + (messages[key].total if key in messages else 0)
        assert row.messages == (messages[key].rows if key in messages else 0)
        assert row.total == pytest.approx(total, nan_ok=True)


def test_idle_topic_keeps_the_report_going(spark, tables_dir):
    report = streams.live_heartbeat_totals(spark, tables_dir, idle_intervals=2, interval_s=1)
    last = report.groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [r.batch_id for r in last] == list(range(last[0].batch_id, last[-1].batch_id + 1))
    totals = {r.distributor_id: r.total for r in topic.topic_final_totals(spark, tables_dir).collect()}
    for batch in last[-2:]:
        rows = report.where(f"batch_id = {batch.batch_id}").collect()
        assert len(rows) == len(totals) and all(r.total == pytest.approx(totals[r.distributor_id], nan_ok=True) for r in rows)
        assert all(r.delta_pct == 0 or r.delta_pct != r.delta_pct for r in rows)
