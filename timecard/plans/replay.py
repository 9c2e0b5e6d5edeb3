"""Replays of past syncs: what each trigger would have written with the rows that had landed by then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecard.operators import runs as R
from timecard.operators.entries import logged, normalise_entries
from timecard.operators.events import eligible, with_event_fields
from timecard.operators.versions import entry_version_spans, event_version_spans
from timecard.plans.tables import Tables

SPAN = ["known_from", "known_until"]


def _known(at: Column, since: Column, until: Column) -> Column:
    return (since <= at) & (until.isNull() | (at < until))


def replay_sync_frame(events: DataFrame, entries: DataFrame, runs: DataFrame) -> DataFrame:
    """The meetings that each sync trigger would have written, from all landed versions of events and entries.

    A trigger at as_of knows the versions that had landed by then. Every version gets the span of time in which it was
    the newest one known, so all triggers are replayed by one join instead of one after another. A meeting is written by
    the first trigger whose window it overlaps while it is pending; later triggers skip the same owner, start and title.
    `rewritten` marks a meeting that an earlier trigger wrote under another start or title.
    """
    versions = event_version_spans(events).where("not status <=> 'cancelled'")
    meetings = eligible(with_event_fields(versions, carry=SPAN)).select(
        "owner_id", "event_id", "start_tm", "end_tm", "summary", *SPAN)
    windows = R.run_windows(runs).select("run_id", "owner_id", "event_from", "event_to")
    due = R.overlap_join(meetings, windows, "start_tm", "end_tm", "event_from", "event_to").where(
        _known(F.col("event_to"), F.col("known_from"), F.col("known_until"))).drop(*SPAN)

    times = logged(normalise_entries(entry_version_spans(entries), carry=SPAN))
    entry = times.select(*(F.col(c).alias(f"e_{c}") for c in ("owner_id", "start_tm", "description", *SPAN)))
    same = ((due["owner_id"] == entry["e_owner_id"]) & (due["start_tm"] == entry["e_start_tm"])
            & due["summary"].eqNullSafe(entry["e_description"])
            & _known(due["event_to"], entry["e_known_from"], entry["e_known_until"]))
    pending = due.join(entry, same, "left_anti").withColumn("trigger", F.struct("event_to", "run_id"))

    first = F.min("trigger").over(Window.partitionBy("owner_id", "start_tm", "summary"))
    written = pending.withColumn("first", first).where("trigger = first")
    turn = F.row_number().over(Window.partitionBy("owner_id", "event_id").orderBy("trigger"))
    return written.select("run_id", "owner_id", "event_id", "start_tm", "summary", (turn > 1).alias("rewritten"))


def replay_sync(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return replay_sync_frame(t.calendar_events, t.time_entries, t.runs)
