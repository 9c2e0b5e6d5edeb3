"""Match events to logged time entries.

Events and entries meet on (owner_id, start instant, title = description).
Instants compare as UTC values, so offsets do not matter. The key is fine
grained (a calendar's meetings at one instant under one title), so neither a
large shared calendar nor a popular title concentrates the join in one task;
the adaptive planner splits any partition that is still skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecard.operators.entries import logged


def _entry_side(entries: DataFrame) -> DataFrame:
    return entries.select(
        F.col("owner_id").alias("_e_owner"),
        F.col("start_tm").alias("_e_start"),
        F.col("description").alias("_e_desc"),
        "entry_id", "pid", "duration",
    )


def match_events_to_entries(events: DataFrame, entries: DataFrame, null_titles_match: bool = True) -> DataFrame:
    """Every (event, entry) pair with equal owner, start instant and title.

    `events` carries owner_id, event_id, start_tm and summary; `entries` is
    normalised (owner_id, entry_id, start_tm, description, duration, pid).
    A null title matches a null description when `null_titles_match`.
    Returns the event columns plus entry_id, pid and duration.
    """
    e = _entry_side(entries)
    title_eq = (
        events["summary"].eqNullSafe(e["_e_desc"]) if null_titles_match else events["summary"] == e["_e_desc"]
    )
    cond = (events["owner_id"] == e["_e_owner"]) & (events["start_tm"] == e["_e_start"]) & title_eq
    return events.join(e, cond, "inner").drop("_e_owner", "_e_start", "_e_desc")


def find_unlogged_events(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Events with no logged entry (pid or duration set) at the same instant and title.

    Two null titles count as equal. Entries with neither pid nor duration
    are ignored: they neither suppress nor multiply an event.
    """
    e = _entry_side(logged(entries)).select("_e_owner", "_e_start", "_e_desc")
    cond = (
        (events["owner_id"] == e["_e_owner"])
        & (events["start_tm"] == e["_e_start"])
        & events["summary"].eqNullSafe(e["_e_desc"])
    )
    return events.join(e, cond, "left_anti")
