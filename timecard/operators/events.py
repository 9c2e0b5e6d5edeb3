"""Per-event features and eligibility filters over current events.

Everything here is a narrow projection or filter: no shuffle, and Catalyst
prunes the derived columns a caller does not select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecard.functions import attendees as A
from timecard.functions.instants import instant, wall_clock_hour
from timecard.functions.text import event_text
from timecard.schemas import STRING_FEATURES

DEFAULT_COLOR = "99"
OUT_OF_OFFICE = "outOfOffice"

# Columns the model work uses, beside the keys.
EVENT_WORK_COLUMNS = [
    "start", "end", "attendees", "creator", "summary", "eventType", "colorId", "description",
]

FEATURE_COLUMNS = [
    "owner_id", "event_id", *STRING_FEATURES, "attendee_cnt", "start_hour",
]


def select_event_columns(events: DataFrame) -> DataFrame:
    """Keys plus the eight columns the model work uses, unchanged."""
    return events.select("owner_id", F.col("id").alias("event_id"), *EVENT_WORK_COLUMNS)


def default_color(color: str = "colorId") -> F.Column:
    return F.coalesce(F.col(color), F.lit(DEFAULT_COLOR))


def with_event_fields(events: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Derive every per-event field from the raw event columns.

    Adds: event_id, start_iso, end_iso, start_tm, end_tm, creator (e-mail),
    colorId with the default, the five attendee positions, attendee_list,
    attendee_cnt, response, start_hour, text, and description replaced by
    the title (text is built from the original description first).
    Columns named in `carry` pass through unchanged.
    """
    df = events.select(
        *carry,
        "owner_id",
        F.col("id").alias("event_id"),
        F.col("creator.email").alias("creator"),
        "summary",
        "eventType",
        default_color().alias("colorId"),
        F.col("summary").alias("description"),
        *A.nth_attendee_columns(),
        A.attendee_list().alias("attendee_list"),
        event_text().alias("text"),
        A.attendee_count().alias("attendee_cnt"),
        F.col("start.dateTime").alias("start_iso"),
        F.col("end.dateTime").alias("end_iso"),
        A.own_response().alias("response"),
    )
    df = df.withColumn("start_tm", instant("start_iso")).withColumn("end_tm", instant("end_iso"))
    return df.withColumn("start_hour", wall_clock_hour("start_iso", "start_tm"))


def not_out_of_office(event_type: str = "eventType") -> F.Column:
    """True unless the type is exactly 'outOfOffice'; a null type passes."""
    return ~F.col(event_type).eqNullSafe(OUT_OF_OFFICE)


def has_start(start_tm: str = "start_tm") -> F.Column:
    return F.col(start_tm).isNotNull()


def accepted(response: str = "response") -> F.Column:
    return F.col(response).eqNullSafe("accepted")


def eligible(df: DataFrame) -> DataFrame:
    """Events that are not out of office, have a start instant, and are accepted."""
    return df.filter(not_out_of_office() & has_start() & accepted())


def event_features(fields: DataFrame) -> DataFrame:
    """The twelve string features, attendee count and start hour per event."""
    return fields.select(*FEATURE_COLUMNS)


QUARANTINE_REASONS = ["bad_start", "missing_start", "bad_end", "missing_end", "end_before_start"]


def quarantine_bad_events(events: DataFrame) -> DataFrame:
    """One row per (event, reason) for events whose times cannot be used.

    All-day events, which carry only dates, are not bad.
    """
    s_iso, e_iso = F.col("start.dateTime"), F.col("end.dateTime")
    s_tm, e_tm = instant(s_iso), instant(e_iso)
    reasons = F.array(
        F.when(s_iso.isNotNull() & s_tm.isNull(), F.lit("bad_start")),
        F.when(s_iso.isNull() & F.col("start.date").isNull(), F.lit("missing_start")),
        F.when(e_iso.isNotNull() & e_tm.isNull(), F.lit("bad_end")),
        F.when(e_iso.isNull() & F.col("end.date").isNull(), F.lit("missing_end")),
        F.when(s_tm.isNotNull() & e_tm.isNotNull() & (e_tm < s_tm), F.lit("end_before_start")),
    )
    return (
        events.select("owner_id", F.col("id").alias("event_id"), reasons.alias("_r"))
        .select("owner_id", "event_id", F.explode(F.array_compact("_r")).alias("reason"))
    )
