"""Landed poll responses: unwrap their items and force them into the event layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timecard.schemas import CALENDAR_EVENT_COLUMNS, EVENT_ITEM, EVENT_KEYS

# Items read as raw JSON text, and items read into the declared event layout.
_RAW_ITEMS = T.StructType([T.StructField("items", T.ArrayType(T.StringType()))])
_TYPED_ITEMS = T.StructType([T.StructField("items", T.ArrayType(EVENT_ITEM))])


# Strings of any length are read; NaN and the like aren't JSON.
_JSON = {"maxStringLen": str(2**31 - 1), "allowNonNumericNumbers": "false"}


def parseable(body: str = "body") -> F.Column:
    """True when the body is one JSON value and nothing else; repeated keys are allowed."""
    one = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), "array<string>", _JSON)
    return F.coalesce(F.size(one) == 1, F.lit(False))


def scan_events(responses: DataFrame) -> DataFrame:
    """One row per element of `items` of each parseable body, in array order, as JSON text."""
    parsed = responses.filter(parseable()).select(
        "response_id", "owner_id", "landed_at", F.from_json("body", _RAW_ITEMS, _JSON)["items"].alias("_items"))
    return parsed.select(
        "response_id", "owner_id", "landed_at", F.posexplode("_items").alias("item_index", "item")
    ).select("response_id", "owner_id", "landed_at", F.col("item_index").cast("int"), "item")


def conform_events(responses: DataFrame) -> DataFrame:
    """Each item in the 32-key event layout: keys by exact name, missing keys null, others dropped.

    Nested start, end, creator and attendees become structs; organizer,
    originalStartTime, conferenceData, reminders, extendedProperties and
    attachments stay JSON text.
    """
    parsed = responses.filter(parseable()).select(
        "response_id", "owner_id", "landed_at", F.from_json("body", _TYPED_ITEMS, _JSON)["items"].alias("_items"))
    items = parsed.select(
        "response_id", "owner_id", "landed_at", F.posexplode("_items").alias("item_index", "_e"))
    return items.select(
        "response_id", F.col("item_index").cast("int"), "owner_id",
        *[F.col(f"_e.{k}").alias(k) for k in EVENT_KEYS], "landed_at")


def quarantine(responses: DataFrame) -> DataFrame:
    """(response_id, reason) for bodies that are not valid JSON."""
    return responses.filter(~parseable()).select("response_id", F.lit("unparseable").alias("reason"))


def event_rows(responses: DataFrame) -> DataFrame:
    """Conformed items in the calendar_events column order."""
    return conform_events(responses).select(*CALENDAR_EVENT_COLUMNS, "response_id", "item_index")
