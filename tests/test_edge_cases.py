"""One owner's made-up day of meetings, each row exercising one matching or labelling rule."""

from __future__ import annotations

import pytest

from tests.builders import attendee, entries_frame, entry, event, events_frame, projects_frame
from timecard.plans.meetings import pending_frame, training_set_frame


def t(h: int, m: int = 0, day: int = 15, off: str = "+01:00") -> str:
    return f"2021-03-{day:02d}T{h:02d}:{m:02d}:00{off}"


def utc(h: int, m: int = 0, day: int = 15) -> str:
    return f"2021-03-{day:02d}T{h - 1:02d}:{m:02d}:00+00:00"


@pytest.fixture(scope="module")
def day(spark):
    two = [attendee("me@example.com", True), attendee("a@example.com")]
    six = [attendee(f"p{i}@example.com") for i in range(5)] + [attendee("me@example.com", True)]
    evs = [
        event("c01", t(9), t(9, 30), "Standup", attendees=two),
        event("c02", t(10), t(10, 30), "Code review", color=None, description=None),
        event("c03", t(11), t(11, 30), "Design sync", attendees=six),
        event("c04", t(12), t(12, 30), "Staffing"),
        event("c05", t(13), t(13, 30), "Hiring plan"),
        event("c06", t(14), t(14, 30), "Client call"),
        event("c07", t(15), t(15, 30), "Dentist", event_type="outOfOffice"),
        event("c08", None, None, "Holiday", date="2021-03-15"),
        event("c09", t(16), t(16, 30), "Webinar", attendees=[attendee("me@example.com", True, "declined")]),
        event("c10", t(17), t(17, 30), "Admin"),
        event("c11", t(18), t(18, 30), "Old work"),
        event("c12", t(19), t(19, 30), "Legacy", event_type=None),
        event("c13", t(20), t(22, day=16), "Offsite"),
        event("c14", t(21), t(21, 30), "Room booking", attendees=[attendee("a@example.com"), attendee(None)]),
        event("c15", t(22), t(22, 30), None),
        # An older version of c06 that must lose to the newer one above.
        event("c06", t(8), t(8, 30), "Client call (draft)", updated="2021-02-01T00:00:00.000Z"),
        # A cancelled event never counts.
        event("c16", t(23), t(23, 30), "Cancelled", status="cancelled"),
    ]
    ens = [
        entry(1, utc(9), "Standup", 10), entry(2, utc(10), "Code review", 10), entry(3, utc(11), "Design sync", 10),
        entry(4, utc(12), "Staffing", 20), entry(5, utc(13), "Hiring plan", 30),
        entry(6, utc(17), "Admin", None, 900), entry(7, utc(18), "Old work", 999),
        # Entry with neither pid nor duration: ignored by the unlogged test.
        entry(8, utc(14), "Client call", None, None),
    ]
    projects = projects_frame(spark, [(10, "Engineering"), (20, "PMO"), (30, "Resourcing"), (40, "Sales")])
    return events_frame(spark, evs), entries_frame(spark, ens), projects


def test_training_rows(day):
    events, entries, projects = day
    ts = {r.event_id: r for r in training_set_frame(events, entries, projects).collect()}
    assert sorted(ts) == ["c01", "c02", "c03", "c04", "c05"]
    assert [k for k, r in sorted(ts.items()) if r.split == "test"] == ["c03"]
    assert ts["c01"].start_hour == 9 and ts["c01"].third_attendee == "" and ts["c01"].second_attendee == "a@example.com"
    assert ts["c02"].colorId == "99" and ts["c02"].text == "Code review " and ts["c02"].description == "Code review"
    assert ts["c03"].attendee_cnt == 6
    assert ts["c04"].name == "Resourcing" and ts["c05"].name == "Resourcing"
    assert ts["c04"].split == "train" and ts["c05"].split == "train"


def test_empty_inputs(spark, day):
    events, entries, projects = day
    assert pending_frame(events.limit(0), entries).count() == 0
    assert pending_frame(events, entries.limit(0)).count() == 11  # every eligible event, none logged
    assert training_set_frame(events, entries.limit(0), projects).count() == 0


def test_entries_without_pid_or_description_columns(spark, day):
    from timecard.operators.entries import default_entry_columns, normalise_entries

    _, entries, _ = day
    bare = normalise_entries(entries.drop("pid", "description"))
    out = default_entry_columns(bare).collect()
    assert {r.pid for r in out} == {-1} and {r.description for r in out} == {"na"}
    assert default_entry_columns(normalise_entries(entries.limit(0))).count() == 0
