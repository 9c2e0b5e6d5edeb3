"""Collapse landed histories to current versions.

Both tables land every version of a record, plus redelivered copies. The
newest version per key is kept with a `row_number() = 1` filter over the key.
The key includes the event or entry id, so no single calendar (however large)
concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timecard.functions.instants import instant


# Final tie-breakers, for landed rows that share every version marker yet
# differ in content: set values win over nulls, then the greater value. The
# columns the event features read come first, so ranking on that prefix alone
# (FEATURE_TIE_BREAKERS) picks rows with the same features and lets the scan
# skip the wide columns nothing downstream reads.
FEATURE_TIE_BREAKERS = [
    "status", "summary", "description", "start.dateTime", "end.dateTime", "creator.email", "eventType",
    "colorId", "start.date", "end.date", "start.timeZone", "end.timeZone",
]
OTHER_TIE_BREAKERS = [
    "kind", "htmlLink", "created", "organizer", "recurringEventId", "originalStartTime", "iCalUID", "hangoutLink",
    "conferenceData", "reminders", "location", "visibility", "transparency", "extendedProperties", "attachments",
    "guestsCanModify", "privateCopy", "endTimeUnspecified", "guestsCanInviteOthers",
]
EVENT_TIE_BREAKERS = FEATURE_TIE_BREAKERS + OTHER_TIE_BREAKERS
ENTRY_TIE_BREAKERS = ["start", "stop", "duration", "description", "pid", "owner_id", "created_with"]


def _attendee_order() -> list:
    return [
        F.size("attendees").desc_nulls_last(),
        F.array_join(F.col("attendees.email"), ",").desc_nulls_last(),
        F.array_join(F.col("attendees.responseStatus"), ",").desc_nulls_last(),
        F.array_join(F.transform("attendees", lambda a: a["self"].cast("string")), ",").desc_nulls_last(),
    ]


def _event_order(full_row: bool) -> list:
    return [
        instant("updated").desc_nulls_last(),
        F.col("landed_at").desc_nulls_last(),
        F.col("sequence").desc_nulls_last(),
        F.col("etag").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in FEATURE_TIE_BREAKERS],
        *_attendee_order(),
        *([F.col(c).desc_nulls_last() for c in OTHER_TIE_BREAKERS] if full_row else []),
    ]


def latest_event_versions(events: DataFrame, full_row: bool = True) -> DataFrame:
    """Newest landed version of each (owner_id, id); all columns unchanged.

    Order: latest `updated` instant (null or unparseable last), then later
    landed_at, higher sequence, greater etag, then content. With
    `full_row=False` only the columns the event features read break the
    remaining ties, which is enough when only those columns are used.
    Cancelled versions are kept.
    """
    w = Window.partitionBy("owner_id", "id").orderBy(*_event_order(full_row))
    # Dealt out first: the order's expressions, which repeat much of a row, are then worked out after the shuffle.
    return events.repartition("owner_id", "id").withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_events(events: DataFrame) -> DataFrame:
    """Latest versions that are not cancelled, ranked on the feature columns."""
    latest = latest_event_versions(events, full_row=False)
    return latest.filter(~F.col("status").eqNullSafe("cancelled"))


def _entry_order() -> list:
    return [
        instant("at").desc_nulls_last(),
        F.col("at").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in ENTRY_TIE_BREAKERS],
    ]


def dedupe_time_entries(entries: DataFrame) -> DataFrame:
    """Latest version of each entry id by its `at` instant (null or unparseable last)."""
    w = Window.partitionBy("id").orderBy(*_entry_order())
    return entries.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _with_validity(rows: DataFrame, key: list[str], order: list, known_at: str) -> DataFrame:
    """Rows that were the newest known version of their key at some time, with the span in which they were.

    A row is known from `known_at` on. It counts from then until a newer version becomes known; one that was overtaken
    before it became known never counted. known_until is null for versions that still count.
    """
    known = rows.where(F.col(known_at).isNotNull()).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    by_time = Window.partitionBy(*key).orderBy(known_at)  # rows known since the same time count together
    leading = known.withColumn("_best", F.min("_rank").over(by_time)).where(F.col("_rank") == F.col("_best"))
    return (leading.withColumn("known_until", F.lead(known_at).over(by_time))
            .withColumnRenamed(known_at, "known_from").drop("_rank", "_best"))


def event_version_spans(events: DataFrame) -> DataFrame:
    """Event versions with known_from and known_until, the span in which each was its event's newest landed version."""
    return _with_validity(events.withColumn("_landed", F.col("landed_at")), ["owner_id", "id"], _event_order(False), "_landed")


def entry_version_spans(entries: DataFrame) -> DataFrame:
    """Entry versions with known_from and known_until, the span in which each was its entry's latest change."""
    return _with_validity(entries.withColumn("_changed", instant("at")), ["id"], _entry_order(), "_changed")
