"""Timesheets against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from timecard.plans import timesheets

ENTRIES = "owner_id long, entry_id long, start_tm timestamp, description string, duration long, pid long"


def utc(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def entries(spark):
    # Budapest is an hour ahead of UTC in winter; on 31 March 2024 its day had 23 hours
    return spark.createDataFrame([
        (1, 1, utc(2024, 1, 10, 22, 30), "late", 3600, 7),  # 23:30 to 00:30
        (1, 2, utc(2024, 1, 10, 22, 45), "late", 600, None),
        (1, 3, utc(2024, 1, 10, 23, 30), "touches", 60, 7),
        (1, 4, utc(2024, 1, 10, 9), "running", -5, 7),
        (1, 5, None, "no start", 60, 7),
        (2, 6, utc(2024, 3, 30, 23), "whole days", 82_800 + 86_400, 8),
    ], ENTRIES)


def test_time_is_split_at_local_midnight(spark):
    projects = spark.createDataFrame([(7, "Seven"), (7, "Seven"), (8, None)], "id long, name string")
    got = {tuple(r) for r in timesheets.daily_timesheet_frame(entries(spark), projects).collect()}
    assert got == {
        (1, dt.date(2024, 1, 10), 7, "Seven", 1, 1800), (1, dt.date(2024, 1, 10), -1, None, 1, 600),
        (1, dt.date(2024, 1, 11), 7, "Seven", 2, 1860),
        (2, dt.date(2024, 3, 31), 8, None, 1, 82_800), (2, dt.date(2024, 4, 1), 8, None, 1, 86_400)}


def test_overlaps_count_once_in_covered_time(spark):
    got = {tuple(r) for r in timesheets.overlapping_time_frame(entries(spark)).collect()}
    assert got == {
        (1, dt.date(2024, 1, 10), 2400, 1800, 600), (1, dt.date(2024, 1, 11), 1860, 1860, 0),
        (2, dt.date(2024, 3, 31), 82_800, 82_800, 0), (2, dt.date(2024, 4, 1), 86_400, 86_400, 0)}


def test_labels_that_differ_from_the_usual_one(spark):
    rows = [(1, f"e{i}", i, "Sync", "A" if i < 3 else "B") for i in range(5)]  # three of five: A is usual
    rows += [(1, "f", 9, "sync", "B"), (2, "g", 10, "Tie", "A"), (2, "h", 11, "Tie", "B")]
    examples = spark.createDataFrame(rows, "owner_id long, event_id string, entry_id long, summary string, name string")
    got = {tuple(r) for r in timesheets.inconsistent_labels_frame(examples).collect()}
    assert got == {(1, "e3", 3, "Sync", "B", "A", 5, 3), (1, "e4", 4, "Sync", "B", "A", 5, 3)}
