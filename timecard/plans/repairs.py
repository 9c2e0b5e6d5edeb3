"""Repairs of the entries that the sync wrote for meetings that changed afterwards.

Repairs are kept in an append-only log beside the entries, and the entry table is read through it. A run that stops before
its one append leaves nothing behind, and a rerun sees the repaired entries, so nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecard.functions.instants import instant
from timecard.plans.corrections import stale_entries_frame
from timecard.plans.meetings import current_entries
from timecard.plans.sync import ENTRY_TAG
from timecard.plans.tables import Tables
from timecard.session import cut_lineage
from timecard.sources.registry import read_table_or_empty
from timecard.sources.sinks import writer_lock

UPDATE, DELETE = "update", "delete"
REPAIR_SCHEMA = "entry_id long, owner_id long, event_id string, action string, start_tm timestamp, description string"
LOG_SCHEMA = f"{REPAIR_SCHEMA}, turn long"


def synced_ids(versions: DataFrame, client: str = ENTRY_TAG) -> DataFrame:
    """entry_id of the entries that `client` created, from all landed versions."""
    first = F.min(F.struct(instant("at").alias("at_tm"), "at", "created_with"))
    return versions.groupBy(F.col("id").alias("entry_id")).agg(first.alias("first")).where(
        F.col("first.created_with") == client).select("entry_id")


def repair_entries_frame(events: DataFrame, entries: DataFrame, synced: DataFrame) -> DataFrame:
    """What to do with each stale entry of the sync: entry_id, owner_id, event_id, action, start_tm, description.

    `events` has every landed version, `entries` the current entries, `synced` the sync's entry ids. An entry follows its
    meeting to a new start or title, unless another entry is there or a lower id goes there; otherwise it is deleted.
    Entries made by people are never touched.
    """
    stale = stale_entries_frame(events, entries).join(synced, "entry_id", "left_semi").where(
        "not (reason = 'moved' and start_tm is null)")
    changed = F.col("reason").isin("moved", "renamed")
    one = stale.groupBy("entry_id", "owner_id").agg(
        F.min(F.struct((~changed).alias("gone"), "event_id", "start_tm", "summary")).alias("e")).select("entry_id", "owner_id", "e.*")
    taken = entries.select(F.col("owner_id").alias("o"), F.col("start_tm").alias("s"), F.col("description").alias("d")).distinct()
    there = (one["owner_id"] == taken["o"]) & (one["start_tm"] == taken["s"]) & one["summary"].eqNullSafe(taken["d"])
    free = one.where("not gone").join(taken, there, "left_anti")
    first = F.row_number().over(Window.partitionBy("owner_id", "start_tm", "summary").orderBy("entry_id"))
    updated = free.withColumn("place", first).where("place = 1").select("entry_id", F.lit(True).alias("updated"))
    found = one.join(updated, "entry_id", "left")
    return found.select(
        "entry_id", "owner_id", "event_id", F.when(F.col("updated"), UPDATE).otherwise(DELETE).alias("action"),
        F.when(F.col("updated"), F.col("start_tm")).alias("start_tm"), F.when(F.col("updated"), F.col("summary")).alias("description"))


def with_repairs(entries: DataFrame, log: DataFrame) -> DataFrame:
    """Current entries as the last repair of each left them."""
    last = log.groupBy("entry_id").agg(F.max_by(F.struct("action", "start_tm", "description"), "turn").alias("r"))
    kept = entries.join(last, "entry_id", "left").where(~F.col("r.action").eqNullSafe(DELETE))
    change = F.col("r").isNotNull()
    return kept.withColumns({name: F.when(change, F.col(f"r.{name}")).otherwise(F.col(name))
                             for name in ("start_tm", "description")}).select(entries.columns)


def apply_repairs(spark: SparkSession, events: DataFrame, entries: DataFrame, synced: DataFrame, path: str) -> DataFrame:
    """Find the repairs that are due and append them to the log at `path`; returns them. One writer at a time."""
    with writer_lock(spark, f"{path}.lock"):
        log = cut_lineage(read_table_or_empty(spark, path, LOG_SCHEMA))
        due = cut_lineage(repair_entries_frame(events, with_repairs(entries, log), synced))
        turn = (log.agg(F.max("turn")).first()[0] or 0) + 1
        due.withColumn("turn", F.lit(turn).cast("long")).write.mode("append").parquet(path)
    return due


def repair_entries(spark: SparkSession, base: str) -> DataFrame:
    """The repairs due for the landed tables."""
    t = Tables(spark, base)
    return repair_entries_frame(t.calendar_events, current_entries(t.time_entries), synced_ids(t.time_entries))
