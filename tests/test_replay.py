"""Replayed triggers and trigger windows against answers worked out by hand."""

from __future__ import annotations

import base64
import datetime as dt

from tests.builders import entries_frame, entry, event, events_frame
from timecard import schemas
from timecard.plans.replay import replay_sync_frame


def at(hour: int, day: int = 15) -> dt.datetime:
    return dt.datetime(2021, 3, day, hour, tzinfo=dt.timezone.utc)


def text(time: dt.datetime) -> str:
    return time.strftime("%Y-%m-%dT%H:%M:%SZ")


def triggers(spark, rows: list[tuple]):
    """Triggers from (run_id, as_of, look-back hours)."""
    data = [(n, 1, as_of, base64.b64encode(str(hours).encode()).decode()) for n, as_of, hours in rows]
    return spark.createDataFrame(data, schemas.RUNS)


def test_triggers_know_only_what_had_landed(spark):
    def version(eid, start, landed, updated=1, **other):
        return event(eid, text(at(start)), text(at(start + 1)), other.pop("summary", eid), landed=at(landed),
                     updated=f"2021-03-0{updated}T00:00:00.000Z", **other)

    events = [
        version("plain", 9, 8),
        version("moved", 9, 8), version("moved", 10, 12, updated=2),           # written again after the edit
        version("late edit", 9, 8, updated=3), version("late edit", 10, 12),   # an old version that lands later: no edit
        version("late", 9, 13),                                                # lands after the first trigger
        version("cancelled", 9, 8), version("cancelled", 9, 9, updated=2, status="cancelled"),
        version("withdrawn", 9, 8), version("withdrawn", 9, 12, updated=2, status="cancelled"),
        version("logged", 9, 8), version("logged later", 9, 8),
        version("copy", 9, 8, summary="plain"),                                # the same start and title as another
        version("after", 9, 20),                                               # lands after the last trigger
    ]
    entries = [entry(1, text(at(9)), "logged", 7, at=text(at(10))), entry(2, text(at(9)), "logged later", 7, at=text(at(12))),
               entry(3, text(at(9)), "late", 7, at=text(at(10))), entry(3, text(at(9)), "other", 7, at=text(at(13)))]
    runs = triggers(spark, [(1, at(11), 8), (2, at(14), 8), (3, at(14), 8)])
    got = replay_sync_frame(events_frame(spark, events * 2), entries_frame(spark, entries * 2), runs.union(runs)).collect()
    assert sorted((r.run_id, r.event_id, r.start_tm.hour, r.rewritten) for r in got) == [
        (1, "copy", 9, False), (1, "late edit", 9, False), (1, "logged later", 9, False), (1, "moved", 9, False),
        (1, "plain", 9, False), (1, "withdrawn", 9, False), (2, "late", 9, False), (2, "moved", 10, True)]
