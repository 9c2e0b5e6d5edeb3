"""Repairs of the sync's entries against answers worked out by hand."""

from __future__ import annotations

from tests.builders import entries_frame, entry, event, events_frame
from timecard.operators.matching import find_unlogged_events
from timecard.plans import repairs
from timecard.plans.meetings import current_entries, eligible_events

NINE, TEN = "2021-03-15T09:00:00Z", "2021-03-15T10:00:00Z"
LATER = "2021-03-02T00:00:00.000Z"


def test_entries_follow_their_meetings(spark, scratch):
    names = ["moved", "renamed", "cancelled", "to a taken place", "by hand", "same"]
    rows = [event(name, NINE, TEN, name) for name in names]
    rows += [event("moved", TEN, TEN, "moved", updated=LATER), event("renamed", NINE, TEN, "new name", updated=LATER),
             event("cancelled", NINE, TEN, "cancelled", status="cancelled", updated=LATER),
             event("to a taken place", TEN, TEN, "logged", updated=LATER), event("by hand", TEN, TEN, "by hand", updated=LATER),
             event("twin", TEN, TEN, "other", updated=LATER), event("twin", NINE, TEN, "moved")]
    logged = [entry(n, NINE, name, 7) for n, name in enumerate(names)] + [entry(6, NINE, "moved", 7), entry(9, TEN, "logged", 7)]
    logged = [(*row[:-1], "web" if row[0] in (4, 9) else "sync_app") for row in logged]
    events, versions = events_frame(spark, rows * 2), entries_frame(spark, logged * 2)
    entries, synced, log = current_entries(versions), repairs.synced_ids(versions), f"{scratch}/repairs"

    found = repairs.apply_repairs(spark, events, entries, synced, log).collect()
    assert sorted((r.entry_id, r.event_id, r.action, r.start_tm and r.start_tm.hour, r.description) for r in found) == [
        (0, "moved", "update", 10, "moved"), (1, "renamed", "update", 9, "new name"), (2, "cancelled", "delete", None, None),
        (3, "to a taken place", "delete", None, None), (6, "moved", "delete", None, None)]
    assert repairs.apply_repairs(spark, events, entries, synced, log).isEmpty()
    now = repairs.with_repairs(entries, spark.read.schema(repairs.LOG_SCHEMA).parquet(log))
    assert {r.entry_id: (r.start_tm.hour, r.description, r.pid) for r in now.collect()} == {
        0: (10, "moved", 7), 1: (9, "new name", 7), 4: (9, "by hand", 7), 5: (9, "same", 7), 9: (10, "logged", 7)}
    left = {r.event_id for r in find_unlogged_events(eligible_events(events), now).collect()}
    assert left == {"by hand", "twin"}
