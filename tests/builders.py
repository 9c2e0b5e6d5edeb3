"""Build small calendar, entry and project frames for tests.

All names, e-mails and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from timecard import schemas

LANDED = dt.datetime(2021, 3, 16, 0, 0)


def event(eid: str, start: str | None, end: str | None = None, summary: str | None = "x", *, owner: int = 1,
          event_type: str | None = "default", color: str | None = "1", description: str | None = None,
          creator: str | None = "me@example.com", attendees=None, status: str = "confirmed",
          updated: str = "2021-03-01T00:00:00.000Z", landed: dt.datetime = LANDED, etag: str = "e1",
          date: str | None = None, sequence: int = 1) -> dict:
    return {
        "owner_id": owner, "kind": "calendar#event", "etag": etag, "id": eid, "status": status,
        "updated": updated, "summary": summary, "colorId": color,
        "creator": None if creator is None else {"email": creator},
        "start": {"dateTime": start, "date": date, "timeZone": None},
        "end": {"dateTime": end, "date": date, "timeZone": None},
        "sequence": sequence, "attendees": attendees, "eventType": event_type, "description": description,
        "landed_at": landed,
    }


def events_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in schemas.CALENDAR_EVENTS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.CALENDAR_EVENTS)


def entry(eid: int, start: str, description: str | None, pid: int | None, duration: int | None = 1800, *,
          owner: int = 1, at: str = "2021-03-16T00:00:00+00:00", stop: str | None = None) -> tuple:
    return (eid, owner, pid, True, start, stop, duration, description, [], at, "test")


def entries_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.TIME_ENTRIES)


def projects_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    full = [(i, n, 1, True, False, "#000000", "2021-01-01T00:00:00+00:00") for i, n in rows]
    return spark.createDataFrame(full, schemas.PROJECTS)


def attendee(email: str | None, me: bool | None = None, status: str = "accepted") -> dict:
    return {"email": email, "self": me, "responseStatus": status}
