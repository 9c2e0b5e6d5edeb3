"""Explicit schemas for the landed tables and for parsed event items."""

from __future__ import annotations

from pyspark.sql import types as T

DATE_TIME = T.StructType(
    [
        T.StructField("dateTime", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("timeZone", T.StringType()),
    ]
)
CREATOR = T.StructType([T.StructField("email", T.StringType())])
ATTENDEE = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("self", T.BooleanType()),
        T.StructField("responseStatus", T.StringType()),
    ]
)
ATTENDEES = T.ArrayType(ATTENDEE)

# The 32 event keys of a calendar event item, in their declared order.
EVENT_KEYS = [
    "kind", "etag", "id", "status", "htmlLink", "created", "updated",
    "summary", "colorId", "creator", "organizer", "start", "end",
    "recurringEventId", "originalStartTime", "iCalUID", "sequence",
    "attendees", "hangoutLink", "conferenceData", "guestsCanModify",
    "reminders", "eventType", "location", "visibility", "privateCopy",
    "description", "transparency", "extendedProperties",
    "endTimeUnspecified", "attachments", "guestsCanInviteOthers",
]

_KEY_TYPES = {
    "creator": CREATOR,
    "start": DATE_TIME,
    "end": DATE_TIME,
    "attendees": ATTENDEES,
    "sequence": T.IntegerType(),
    "guestsCanModify": T.BooleanType(),
    "privateCopy": T.BooleanType(),
    "endTimeUnspecified": T.BooleanType(),
    "guestsCanInviteOthers": T.BooleanType(),
}

# Keys whose nested JSON value is kept as raw JSON text.
JSON_TEXT_KEYS = [
    "organizer", "originalStartTime", "conferenceData", "reminders",
    "extendedProperties", "attachments",
]

EVENT_ITEM = T.StructType(
    [T.StructField(k, _KEY_TYPES.get(k, T.StringType())) for k in EVENT_KEYS]
)

# Column order of the calendar_events table.
CALENDAR_EVENT_COLUMNS = [
    "owner_id", "kind", "etag", "id", "status", "htmlLink", "created", "updated",
    "summary", "colorId", "creator", "organizer", "start", "end",
    "recurringEventId", "originalStartTime", "iCalUID", "sequence", "attendees",
    "hangoutLink", "conferenceData", "guestsCanModify", "reminders", "eventType",
    "location", "visibility", "privateCopy", "description", "transparency",
    "extendedProperties", "endTimeUnspecified", "attachments",
    "guestsCanInviteOthers", "landed_at",
]

CALENDAR_EVENTS = T.StructType(
    [T.StructField("owner_id", T.LongType())]
    + [EVENT_ITEM[k] for k in CALENDAR_EVENT_COLUMNS[1:-1]]
    + [T.StructField("landed_at", T.TimestampType())]
)

TIME_ENTRIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("pid", T.LongType()),
        T.StructField("billable", T.BooleanType()),
        T.StructField("start", T.StringType()),
        T.StructField("stop", T.StringType()),
        T.StructField("duration", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("at", T.StringType()),
        T.StructField("created_with", T.StringType()),
    ]
)

PROJECTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("wid", T.LongType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("billable", T.BooleanType()),
        T.StructField("color", T.StringType()),
        T.StructField("at", T.StringType()),
    ]
)

RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("data", T.StringType()),
    ]
)

MODEL_REGISTRY = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("projects_path", T.StringType()),
    ]
)

EVENT_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLES = {
    "calendar_events": CALENDAR_EVENTS,
    "time_entries": TIME_ENTRIES,
    "projects": PROJECTS,
    "runs": RUNS,
    "model_registry": MODEL_REGISTRY,
    "event_responses": EVENT_RESPONSES,
}

# The twelve string features, in model block order.
STRING_FEATURES = [
    "creator", "summary", "eventType", "colorId", "description",
    "first_attendee", "second_attendee", "third_attendee", "fourth_attendee",
    "fifth_attendee", "attendee_list", "text",
]
