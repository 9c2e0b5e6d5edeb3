"""What owners corrected or still have to correct: entries of changed meetings, and projects they replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard.functions.instants import instant
from timecard.operators.events import accepted, eligible, not_out_of_office, with_event_fields
from timecard.operators.versions import latest_event_versions
from timecard.plans.meetings import current_entries
from timecard.plans.sync import ENTRY_TAG
from timecard.plans.tables import Tables


def _attended(fields: DataFrame) -> DataFrame:
    return eligible(fields.where("not status <=> 'cancelled'"))


def _fits(entries: DataFrame, events: DataFrame) -> F.Column:
    """Same owner, start instant and title; two missing titles are equal."""
    return ((entries["owner_id"] == events["e_owner"]) & (entries["start_tm"] == events["e_start"])
            & entries["description"].eqNullSafe(events["e_summary"]))


def stale_entries_frame(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries that fitted an earlier version of a meeting and fit no meeting as it stands now.

    `events` has every landed version, `entries` the current entries. One row per entry and meeting, with the meeting's
    present start and title and the first reason that holds: cancelled, not_attending, moved or renamed.
    """
    place = [F.col("owner_id").alias("e_owner"), F.col("start_tm").alias("e_start"), F.col("summary").alias("e_summary")]
    latest = with_event_fields(latest_event_versions(events, full_row=False), carry=["status"])
    now = _attended(latest).select(*place)
    ever = _attended(with_event_fields(events, carry=["status"])).select(*place, "event_id").distinct()
    unmatched = entries.join(now, _fits(entries, now), "left_anti")
    stale = unmatched.join(ever, _fits(unmatched, ever)).select(
        "owner_id", "entry_id", "event_id", F.col("start_tm").alias("logged_start"), "duration")
    reason = (F.when(F.col("status") == "cancelled", "cancelled")
              .when(~accepted() | ~not_out_of_office(), "not_attending")
              .when(~F.col("start_tm").eqNullSafe(F.col("logged_start")), "moved")
              .otherwise("renamed"))
    return stale.join(latest, ["owner_id", "event_id"]).select(
        "owner_id", "entry_id", "event_id", reason.alias("reason"), "start_tm", "summary", "duration")


def prediction_corrections_frame(versions: DataFrame, projects: DataFrame, client: str = ENTRY_TAG) -> DataFrame:
    """Per project that the sync chose: its entries, and how many now have another project or none.

    `versions` has every landed version of each entry. The sync's entries are those that `client` created with a
    project. corrected_to is the project that most of the corrected entries have now, the lowest one on a tie.
    """
    version = F.struct(instant("at").alias("at_tm"), "at", "created_with", "pid")
    spans = versions.groupBy("id").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    chosen = spans.where((F.col("first.created_with") == client) & F.col("first.pid").isNotNull())
    moves = chosen.groupBy(F.col("first.pid").alias("pid"), F.col("last.pid").alias("now")).agg(F.count("*").alias("n"))
    changed = ~F.col("pid").eqNullSafe(F.col("now"))
    rank = F.when(changed & F.col("now").isNotNull(), F.struct(-F.col("n"), "now"))
    per = moves.groupBy("pid").agg(
        F.sum("n").alias("entries"), F.sum(F.when(changed, F.col("n")).otherwise(0)).alias("corrected"),
        F.min(rank)["now"].alias("corrected_to"))
    names = projects.groupBy(F.col("id").alias("pid")).agg(F.min("name").alias("name"))
    return per.join(names, "pid", "left").select(
        "pid", "name", "entries", "corrected", (F.col("corrected") / F.col("entries")).alias("corrected_share"),
        "corrected_to")


def stale_entries(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stale_entries_frame(t.calendar_events, current_entries(t.time_entries))


def prediction_corrections(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return prediction_corrections_frame(t.time_entries, t.projects)
