"""Physical-plan checks for the main event plans, and independence from partition counts."""

from __future__ import annotations

import pytest

from timecard.plans import meetings

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [meetings.pending_events, meetings.training_set,
                                   meetings.match_events_to_entries_query])
def test_no_python_or_cartesian(spark, mid_dir, query):
    plan = _plan(query(spark, mid_dir))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_catalogue_is_broadcast_and_versions_thinned_before_shuffle(spark, mid_dir):
    plan = _plan(meetings.training_set(spark, mid_dir))
    assert "BroadcastExchange" in plan
    assert "WindowGroupLimit" in plan


def test_event_scan_skips_unused_columns(spark, mid_dir):
    df = meetings.pending_events(spark, mid_dir)
    scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line and "calendar_events" in line]
    assert scans and all("conferenceData" not in s and "htmlLink" not in s for s in scans)


def test_results_do_not_depend_on_partition_count(spark, mid_dir):
    key = ["owner_id", "event_id", "entry_id", "name", "split"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = meetings.training_set(spark, mid_dir).select(key).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = meetings.training_set(spark, mid_dir).select(key).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a) == sorted(b)
