"""Stale entries and corrected projects against answers worked out by hand."""

from __future__ import annotations

from tests.builders import attendee, entries_frame, entry, event, events_frame, projects_frame
from timecard.plans import corrections
from timecard.plans.meetings import current_entries

NINE, TEN = "2021-03-15T09:00:00Z", "2021-03-15T10:00:00Z"
LATER = "2021-03-02T00:00:00.000Z"


def test_entries_of_changed_meetings(spark):
    def meeting(eid, start=NINE, answer="accepted", **other):
        return event(eid, start, TEN, other.pop("summary", eid), attendees=[attendee("me@example.com", True, answer)],
                     **other)

    names = ["cancelled", "declined", "away", "moved", "renamed", "same", "replaced", "untitled"]
    rows = [meeting(n, summary=None if n == "untitled" else n) for n in names]
    rows += [
        meeting("cancelled", start=TEN, status="cancelled", updated=LATER),
        meeting("declined", answer="declined", updated=LATER),
        meeting("away", event_type="outOfOffice", updated=LATER),
        meeting("moved", start=TEN, updated=LATER),
        meeting("renamed", summary="new name", updated=LATER),
        meeting("same", description="new text", updated=LATER),
        meeting("replaced", start=TEN, updated=LATER),
        meeting("stand-in", summary="replaced"),  # the entry still fits this one
        meeting("untitled", summary="title", updated=LATER),
        meeting("never", answer="declined"),
    ]
    titles = [None if n == "untitled" else n for n in names] + ["never"]
    logged = [entry(i, NINE, title, 7) for i, title in enumerate(titles)]
    got = corrections.stale_entries_frame(
        events_frame(spark, rows * 2), current_entries(entries_frame(spark, logged * 2))).collect()
    assert sorted((r.entry_id, r.event_id, r.reason, r.start_tm.hour, r.summary, r.duration) for r in got) == [
        (0, "cancelled", "cancelled", 10, "cancelled", 1800), (1, "declined", "not_attending", 9, "declined", 1800),
        (2, "away", "not_attending", 9, "away", 1800), (3, "moved", "moved", 10, "moved", 1800),
        (4, "renamed", "renamed", 9, "new name", 1800), (7, "untitled", "renamed", 9, "title", 1800)]


def test_projects_that_owners_replaced(spark):
    def versions(eid, *pids, client="test"):
        made = [entry(eid, NINE, "x", pid, at=f"2021-03-16T0{hour}:00:00+00:00") for hour, pid in enumerate(pids)]
        return [(*row[:-1], client if hour == 0 else "web") for hour, row in enumerate(made)]

    rows = [*versions(1, 7), *versions(2, 7, 8), *versions(3, 7, 8, 7), *versions(4, 7, 9), *versions(5, 7, None),
            *versions(6, None, 7), *versions(7, 7, 8, client="phone"), *versions(8, 5, None)]
    projects = projects_frame(spark, [(7, "Seven"), (7, "Seven")])
    got = corrections.prediction_corrections_frame(entries_frame(spark, rows * 2), projects, client="test")
    assert sorted(tuple(r) for r in got.collect()) == [(5, None, 1, 1, 1.0, None), (7, "Seven", 5, 3, 0.6, 8)]
